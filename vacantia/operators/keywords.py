"""Crawl coverage metrics per search keyword."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vacantia.operators.relational import join_lookup


def keyword_coverage(runs: DataFrame, links: DataFrame) -> DataFrame:
    """Count each keyword's runs, links, distinct URLs, exclusive URLs and URLs it found first.

    ``links`` is the output of ``extract_card_links``. The default category is the keyword ''.
    """
    runs = runs.select(
        "run_id", "scraped_at", F.coalesce("job_filter", F.lit("")).alias("keyword")
    )
    url_keywords = (
        join_lookup(links, runs, ["run_id"], "inner")
        .groupBy("job_url", "keyword")
        .agg(
            F.count("*").alias("links"),
            F.min(F.struct("scraped_at", "run_id")).alias("found"),
        )
    )
    # Each window partition holds one row per keyword, however often the URL is listed.
    url_window = Window.partitionBy("job_url")
    link_counts = (
        url_keywords.withColumn("is_alone", F.count("*").over(url_window) == 1)
        .withColumn("is_first", F.col("found") == F.min("found").over(url_window))
        .groupBy("keyword")
        .agg(
            F.sum("links").alias("links"),
            F.count("*").alias("urls"),
            F.count_if("is_alone").alias("exclusive_urls"),
            F.count_if("is_first").alias("first_found"),
        )
    )
    run_counts = runs.groupBy("keyword").agg(F.count("*").alias("runs"))
    return run_counts.join(link_counts, "keyword", "left").fillna(0)
