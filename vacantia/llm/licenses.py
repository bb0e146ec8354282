"""Licence detection by sentence matching, using built-in Spark functions and no shuffle.

Each text is split into sentences. Those containing legal keywords are normalised and mapped to the
ids of the sentence patterns they match. Ordered rules over this id sequence then identify the
licences (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010).
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.llm.corpus import select_id_and_text
from vacantia.llm.license_rules import STANDARD_RULES, LicenseRules

UNKNOWN = "unknown"

# Matches terminal punctuation followed by whitespace (except after an abbreviation), or a line that
# is blank apart from comment markers. A single newline is not a boundary, as headers are wrapped.
_SENTENCE_END = r"(?<!\bv|\bver|\binc|\bltd|\bcorp)[.!?]\s|\n[ \t\r#*/;%-]*+\n"

_NORMALISATION_RULES = (
    (r"[^a-z0-9]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:er)? ?(?=\d)", " version "),
    (r" {2,}", " "),
)


def scan_licenses(
    documents: DataFrame, ruleset: LicenseRules = STANDARD_RULES
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``sentence_ids`` and ``unknown_sentences`` for each row.

    ``licenses`` lists distinct SPDX identifiers in order of appearance. ``sentence_ids`` lists the
    ids of the legal sentences in order, as evidence. A legal sentence that matches no pattern is
    labelled ``unknown`` and breaks a rule match, so a licence with an added clause is not reported
    as the standard one. Sentences without legal keywords are skipped.

    Null or empty texts produce empty arrays. Duplicate rows and null ids are preserved. Extra
    columns are ignored.
    """
    lowercased = select_id_and_text(documents).select(
        "doc_id", F.lower("text").alias("text")
    )
    legal_sentences = F.filter(
        F.split("text", _SENTENCE_END),
        lambda sentence: _has_legal_keyword(sentence, ruleset),
    )
    matched_ids = F.transform(
        F.transform(legal_sentences, _normalise),
        lambda sentence: _match_sentence_ids(sentence, ruleset),
    )
    # Most texts contain no legal keyword, so check first to avoid splitting them.
    ids = F.when(
        _has_legal_keyword(F.col("text"), ruleset), F.flatten(matched_ids)
    ).otherwise(F.array())
    return lowercased.select("doc_id", ids.alias("sentence_ids")).select(
        "doc_id",
        _apply_rules(F.col("sentence_ids"), ruleset).alias("licenses"),
        "sentence_ids",
        F.size(F.filter("sentence_ids", lambda name: name == UNKNOWN)).alias(
            "unknown_sentences"
        ),
    )


def _has_legal_keyword(text: Column, ruleset: LicenseRules) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in ruleset.keywords))


def _normalise(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(sentence: Column, ruleset: LicenseRules) -> Column:
    """Return the ids of matching patterns ordered by position, or ``[UNKNOWN]`` if none match."""
    match_positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b{pattern}\b")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in ruleset.sentences.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*match_positions), lambda match: match["place"] > 0)
    )["name"]
    # Bind the array to a lambda variable so the patterns are evaluated once despite two references.
    ids_or_unknown = F.transform(
        F.array(matched_ids),
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )
    return ids_or_unknown[0]


def _apply_rules(sentence_ids: Column, ruleset: LicenseRules) -> Column:
    """Return the distinct licences found by matching rules left to right without overlap."""
    rules = [
        (name, "".join(map(_rule_step_pattern, steps.split())))
        for name, steps in ruleset.rules
    ]
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    matches = F.regexp_extract_all(
        sequence, F.lit("|".join(rule for _, rule in rules)), 0
    )

    def resolve_license(match: Column) -> Column:
        return F.coalesce(
            *(F.when(match.rlike(f"^{rule}$"), name) for name, rule in rules)
        )

    return F.array_distinct(F.transform(matches, resolve_license))


def _rule_step_pattern(step: str) -> str:
    pattern = re.escape(f"<{step.removesuffix('?')}>")
    return f"(?:{pattern})?" if step.endswith("?") else pattern
