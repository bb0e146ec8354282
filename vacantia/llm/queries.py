"""Predefined ``(spark, data_dir)`` queries that run each operator on its full corpus table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacantia.llm import warc
from vacantia.llm.bpe import encode_texts, read_ranks
from vacantia.llm.corpus import get_positive_example_ids, read_corpus
from vacantia.llm.decontamination import find_leaks
from vacantia.llm.importance import resample_by_quality
from vacantia.llm.licenses import scan_licenses
from vacantia.llm.lm_scoring import cross_entropy_difference
from vacantia.llm.near_duplicates import assign_duplicate_classes
from vacantia.llm.prefix_forest import nearest_neighbours
from vacantia.llm.repeated_spans import remove_repeated_spans
from vacantia.llm.sharding import shard_parquet
from vacantia.runtime.scratch import materialize, create_scratch_folder


def entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the positive examples and the corpus."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    return cross_entropy_difference(documents, get_positive_example_ids(labels))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document, with the matching sentences as evidence."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles."""
    documents = read_corpus(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus(spark, data_dir, "benchmark"))


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id,
        unnest([words[i : i + 4] FOR i IN range(1, len(words) - 3)]) AS words
    FROM words
), items AS (
    SELECT id AS item_id, words, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
)
SELECT id AS doc_id, item_id, count(*) / size AS containment
FROM shingles JOIN items USING (words) WHERE NOT is_item
GROUP BY id, item_id, size HAVING containment >= 0.8
"""


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the positive examples and flag the sampled documents."""
    documents = read_corpus(spark, data_dir, "documents")
    return resample_by_quality(documents, read_corpus(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal row counts and checksum each output text."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    return shard_parquet(spark, f"{data_dir}/documents.parquet", shards=16).select(
        "doc_id",
        (F.length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return assign_duplicate_classes(read_corpus(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of the token ids and decoded text."""
    documents = read_corpus(spark, data_dir, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(documents, read_ranks(spark), decode_again=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    removed_chars = F.aggregate(
        "removed_spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(documents).withColumn("removed_chars", removed_chars)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, then read the archive back and summarise each record."""
    folder = create_scratch_folder(spark, "archive")
    index = warc.write_archive(read_corpus(spark, data_dir, "pages"), folder)
    digests = warc.read_records(index, folder).withColumns(
        {
            "payload_bytes": F.length("payload").cast("bigint"),
            "payload_digest": F.sha1("payload"),
        }
    )
    return warc.resolve_revisits(
        materialize(digests.drop("payload", "url"), "records")
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.isnotnull("refers_to"), F.col("response.page_id")).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(html) >= 1000
            THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
