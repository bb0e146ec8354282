"""Streaming alerts for vacancies that match saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.board import BOARD_VOCABULARY, BoardVocabulary
from vacantia.functions.keys import fingerprint
from vacantia.functions.text import distinct_words
from vacantia.operators.clean import drop_screening_text
from vacantia.operators.relational import filter_not_null
from vacantia.runtime.scratch import materialize
from vacantia.schemas import ALERTS, VACANCY_KEY
from vacantia.streaming.arrivals import MicroBatchLog, process_available

# Searches are broadcast up to this size in bytes. Above it, a salted join replicates each search
# across _SHARES salt buckets to mitigate skew from common words.
_MOST_BROADCAST_BYTES = 32 * 2**20
_SHARES = 64


def match_searches(
    staged: DataFrame, searches: DataFrame, wording: BoardVocabulary = BOARD_VOCABULARY
) -> DataFrame:
    """Return distinct search-vacancy pairs where a sighting contains all the search's words.

    Screening text is excluded. Each search uses its longest word, usually the most selective, as
    the join key. Only sightings containing that word are checked for the remaining words.
    """
    length_word_pairs = F.transform(
        "wanted", lambda w: F.struct(F.length(w), w.alias("word"))
    )
    keyed_searches = searches.select(
        "search_id", distinct_words("skills").alias("wanted")
    ).withColumn("word", F.array_max(length_word_pairs)["word"])
    sightings = drop_screening_text(
        filter_not_null(staged, *VACANCY_KEY), wording
    ).select(*VACANCY_KEY, distinct_words("qualifications").alias("asked"))
    word = F.explode_outer("asked").alias("word")
    if _estimate_size_in_bytes(searches) <= _MOST_BROADCAST_BYTES:
        candidates = sightings.select("*", word).join(
            F.broadcast(keyed_searches), "word"
        )
    else:
        # Shuffle only a short ID with each word, then join the full word list back afterwards.
        with_ids = sightings.withColumn("sighting", fingerprint(*sightings.columns))
        with_ids = materialize(with_ids.dropDuplicates(["sighting"]), "sightings")
        salt = F.pmod(F.hash("sighting"), F.lit(_SHARES)).alias("share")
        salted = keyed_searches.withColumn(
            "share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1)))
        )
        joined = with_ids.select("sighting", salt, word).join(
            salted.hint("merge"), ["word", "share"]
        )
        candidates = joined.join(with_ids.hint("merge"), "sighting")
    matches = candidates.filter(F.size(F.array_except("wanted", "asked")) == 0)
    return matches.select(*ALERTS.names).distinct()


def stream_skill_alerts(
    staged: DataFrame,
    searches: DataFrame,
    path: str,
    checkpoint: str,
    wording: BoardVocabulary = BOARD_VOCABULARY,
) -> DataFrame:
    """Append one alert per search and vacancy at its first match, and return all alerts so far.

    Alerts from earlier micro-batches are the only state, so replaying a micro-batch is idempotent.
    """
    log = MicroBatchLog(staged.sparkSession, path, ALERTS)

    def write_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        existing_alerts = log.read(
            [log_id for log_id in log.arrivals() if log_id < batch_id]
        )
        matches = match_searches(batch_df, searches, wording)
        log.write(matches.join(existing_alerts, ALERTS.names, "left_anti"), batch_id)

    process_available(
        staged.select(*VACANCY_KEY, "qualifications"), checkpoint, write_new_alerts
    )
    return log.read().drop("arrival")


def _estimate_size_in_bytes(searches: DataFrame) -> int:
    """Estimate the size of the tokenized searches, erring on the high side."""
    return searches.agg(F.sum(100 + 10 * F.octet_length("skills"))).first()[0] or 0
