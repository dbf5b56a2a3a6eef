"""Mine new text signatures from the attacks that the current ones miss.

Each text is normalized to a *shape*, with numbers and opaque blobs replaced by single-character
placeholders. Every short token n-gram is a candidate phrase, and all candidates are counted over
all traffic. Each missed attack then votes for its best candidate that meets the precision
threshold, which removes redundant variants.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqsift.functions.numeric import total
from reqsift.functions.search import matching_ids
from reqsift.operators import metrics
from reqsift.sources.tables import create_literal_table, repartition_across_cores
from reqsift.sources.workspace import materialize

MAX_PHRASE_TOKENS = 4
# Normalized tokens are under 40 bytes, so this caps the broadcast at about 20 MB.
MAX_BROADCAST_PHRASES = 50_000
# Placeholders and the patterns they replace, in the order in which they are applied.
# Text is lowercased first, so the uppercase placeholders cannot collide with it.
SHAPE_SYMBOLS = {
    "B": "[a-z0-9_-]{40,}",
    "L": "[0-9]{8,}",
    "N": "[0-9]+",
    "U": r"[^\x00-\x7f]+",
}

_TOKEN = "(?:[a-z]++|[^a-z])"


def shape(text: Column | str) -> Column:
    """Lowercase the text and replace its variable parts with ``SHAPE_SYMBOLS`` placeholders."""
    text = F.lower(text)
    for symbol, pattern in SHAPE_SYMBOLS.items():
        text = F.regexp_replace(text, pattern, symbol)
    return text


def extract_phrases(text: Column | str) -> Column:
    """Extract distinct n-grams of 1 to ``MAX_PHRASE_TOKENS`` tokens (words or single symbols)."""
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?=({_TOKEN}{{{size}}})){_TOKEN}"))
        for size in range(1, MAX_PHRASE_TOKENS + 1)
    ]
    return F.array_distinct(F.concat(*ngrams))


def as_regex(phrase: str) -> str:
    """Build a regex that matches texts whose shape contains the phrase."""

    def char_to_regex(character: str) -> str:
        if character in SHAPE_SYMBOLS:
            return SHAPE_SYMBOLS[character]
        return (
            re.escape(character)
            if character.isprintable()
            else rf"\x{ord(character):02x}"
        )

    start = "(^|[^a-z])" if phrase[0].islower() else ""
    end = "([^a-z]|$)" if phrase[-1].islower() else ""
    return f"(?i){start}{''.join(map(char_to_regex, phrase))}{end}"


def mine_patterns(
    texts: DataFrame, count: int, min_attacks: int, min_precision: float
) -> dict[int, str]:
    """Mine the top ``count`` patterns, keyed by rank, from rows of ``text`` and ``label``."""
    shapes = materialize(
        repartition_across_cores(
            metrics.count_by_class(texts, shape("text").alias("shape"))
        )
    )
    attack_count = F.col("attack_rows")
    normal_count = F.col("normal_rows")

    def explode_phrases(df: DataFrame) -> DataFrame:
        return df.withColumn("phrase", F.explode(extract_phrases("shape")))

    rank_key = F.struct(
        (attack_count - normal_count).alias("gain"),
        F.length("phrase").alias("size"),
        "phrase",
    )
    candidates = (
        metrics.roll_up_counts(explode_phrases(shapes), "phrase")
        .filter(
            (attack_count >= min_attacks)
            & (attack_count >= min_precision * (attack_count + normal_count))
        )
        .select("phrase", rank_key.alias("merit"))
    )
    candidates = materialize(candidates)
    # Without a hint, Spark would broadcast the exploded side. It handles skewed phrases itself.
    candidates = candidates.hint(
        "broadcast" if candidates.count() <= MAX_BROADCAST_PHRASES else "merge"
    )
    votes = (
        explode_phrases(
            shapes.filter(attack_count > 0).withColumn("voter", F.sha2("shape", 256))
        )
        .join(candidates, "phrase")
        .groupBy("voter", attack_count)
        .agg(F.max("merit")["phrase"].alias("phrase"))
        .groupBy("phrase")
        .agg(total(attack_count).alias("votes"))
    )
    ranked = votes.filter(F.col("votes") >= min_attacks).orderBy(
        F.desc("votes"), "phrase"
    )
    return {
        rank: as_regex(row.phrase) for rank, row in enumerate(ranked.take(count), 1)
    }


def trial(texts: DataFrame, regexes: Mapping[int, str]) -> DataFrame:
    """Evaluate the patterns on rows of ``request_id``, ``text``, ``label`` and ``split``.

    Hits outside the 'train' split are also reported separately to show how a pattern performs on
    holdout data. ``added_attacks`` counts the attacks that no earlier pattern matches.
    """
    is_attack = F.col("label") == metrics.ATTACK
    is_normal = F.col("label") == metrics.NORMAL
    is_holdout = F.col("split") != "train"
    exploded_matches = F.posexplode_outer(matching_ids("text", regexes)).alias(
        "earlier_hits", "position"
    )
    hits = texts.select("*", exploded_matches)
    counts = hits.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.count_if(is_attack).alias("new_attacks"),
        F.count_if(is_normal).alias("new_false_alarms"),
        F.count_if(is_attack & (F.col("earlier_hits") == 0)).alias("added_attacks"),
        F.count_if(is_attack & is_holdout).alias("held_out_attacks"),
        F.count_if(is_normal & is_holdout).alias("held_out_false_alarms"),
        F.min(F.when(is_attack, F.col("request_id"))).alias("example_request_id"),
    )
    candidates = create_literal_table(
        texts.sparkSession, regexes.items(), "position int, regex string"
    )
    attack_count = F.col("new_attacks")
    precision = attack_count / (attack_count + F.col("new_false_alarms"))
    report = candidates.join(counts, "position").withColumn("precision", precision)
    return report.orderBy("position")
