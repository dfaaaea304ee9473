"""Judge the quality of texts without hand-made labels.

A few simple rules vote on every text: good, poor or no opinion.  None is
right all the time and they overlap, so expectation-maximisation estimates how
each rule votes on good and on poor texts, which gives every combination of
votes a probability.  With these as labels a linear scorer over hashed words
and signs is trained.  It judges all texts, also where the rules are silent.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import ensure_checkpoint_dir

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = ("the of and to in is that for it with der die und das ist nicht mit von den zu "
                  "le la les de des et est que pour dans el los las en es por con una un")
GOOD, POOR, SILENT = "g", "p", "-"
REPEATED_WORD = r"(?<!\S)(\S+)\s+(?=\1(?!\S))"
FALSE_ALARMS = 0.0005  # the most good texts that a rule may be thought to call poor
HASH_BUCKETS = 1 << 14
TRAINING_ROWS = 20_000


def with_votes(docs: DataFrame) -> DataFrame:
    """``docs`` (text, ...) with ``votes``: one letter a rule.  Texts of under five words get no opinion from any.

    What the rules look at is counted once, in whole runs of characters.
    """
    text = F.coalesce("text", F.lit(""))

    def characters(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    split = docs.select(F.struct(*docs.columns).alias("row"), "text", F.split(F.lower(F.trim(text)), r"\s+").alias("all_words"))
    counted = split.select("row", F.struct(
        F.size("all_words").alias("words"),
        characters(r"\p{L}+").alias("letters"),
        characters(r"\p{Lu}+").alias("capitals"),
        (F.length(F.trim(text)) - F.size("all_words") + 1).alias("visible"),  # all but one space a word
        F.regexp_count(text, F.lit(r"([^\p{L}\p{N}\s.])\1")).alias("repeated_signs"),
        F.regexp_count(text, F.lit(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)")).alias("sign_words"),
        F.regexp_count(text, F.lit(REPEATED_WORD)).alias("repeated_words"),
        F.size(F.array_intersect("all_words", F.array(*map(F.lit, FUNCTION_WORDS.split())))).alias("function_words"),
    ).alias("n"))

    def share(part: str, whole: str) -> Column:
        return F.col(f"n.{part}") / F.greatest(F.col(f"n.{whole}"), F.lit(1))

    def below(low: float, high: float, value: Column) -> Column:
        return F.when(value > high, POOR).when(value < low, GOOD).otherwise(SILENT)

    rules = F.concat(
        below(0.2, 0.4, share("capitals", "letters")),  # shouting
        below(0.02, 0.15, share("repeated_signs", "words")),
        below(0.05, 0.2, share("sign_words", "words")),
        below(0.25, 0.4, 1 - share("letters", "visible")),  # text is mostly letters
        below(0.05, 0.2, share("repeated_words", "words")),
        # Running text soon has a few different function words.
        F.when((F.col("n.words") >= 20) & (F.col("n.function_words") >= 4), GOOD).otherwise(SILENT))
    return counted.select("row.*", F.when(F.col("n.words") < 5, SILENT * 6).otherwise(rules).alias("votes"))


def posterior_by_votes(counts: Mapping[str, int], tolerance: float = 1e-9) -> dict[str, float]:
    """The probability of a good text for each combination of votes, from how often each occurs.

    Rules look for different faults, so a poor text need not fail many: the
    search starts from the number of rules that it fails.  Their votes are
    taken as independent given the text's true quality, and silence as no
    evidence.  Texts without a fault anchor what good texts are like.  Texts that
    no rule has an opinion on get the share of good texts among the others.
    """
    heard = {votes: n for votes, n in counts.items() if set(votes) != {SILENT}}
    if not heard:
        return dict.fromkeys(counts, 1.0)
    patterns, n = list(heard), np.array(list(heard.values()), float)
    cast = np.array([[[v == kind for kind in (GOOD, POOR)] for v in p] for p in patterns], float)
    faults = cast[:, :, 1].sum(1)
    good, before = 1 / (1 + np.exp(4 * faults - 3)), None
    while before is None or np.abs(good - before).max() > tolerance:
        before, logs = good, []
        for share in (good, 1 - good):
            weight = n * share
            habit = np.einsum("p,pjk->jk", weight, cast) + 0.1
            habit /= habit.sum(1, keepdims=True)
            if share is good:
                habit[:, 1] = np.minimum(habit[:, 1], FALSE_ALARMS)
            logs.append(np.log((weight.sum() + 1) / (n.sum() + 2)) + np.einsum("pjk,jk->p", cast, np.log(habit)))
        good = np.where(faults == 0, good, 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500))))
    return dict.fromkeys(counts, float(n @ good / n.sum())) | dict(zip(patterns, good.tolist()))


def with_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``terms``: words, runs of signs, and a mark for each word that follows itself."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("terms", F.concat(
        F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}\s]+)"), 1),
        F.array_repeat(F.lit("\n"), F.regexp_count(text, F.lit(REPEATED_WORD)))))


def train_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A scorer of ``terms``, trained on about ``training_rows`` rows of ``docs`` (doc_id, text) chosen by hashed id.

    The rules' habits are estimated over all rows.  None if the rules find
    no good or no poor text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = dict(map(tuple, with_votes(docs.select("text")).groupBy("votes").count().collect()))  # at most 3^6 rows
    posterior = posterior_by_votes(counts)
    if len({p > 0.5 for p in posterior.values()}) < 2:
        return None
    parts = 1 << 30
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(parts * min(1, training_rows / sum(counts.values())))
    good = docs.sparkSession.createDataFrame(list(posterior.items()), "votes string, good double")
    sample = with_terms(with_votes(docs.where(chosen).select("text"))).join(F.broadcast(good), "votes")
    hashing = PipelineModel([HashingTF(inputCol="terms", outputCol="hashed", numFeatures=HASH_BUCKETS),
                             Normalizer(inputCol="hashed", outputCol="features")])
    examples = hashing.transform(sample).select(
        "features", (F.col("good") > 0.5).cast("double").alias("label"), F.abs(2 * F.col("good") - 1).alias("weight"))
    scorer = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(examples.checkpoint())
    return PipelineModel([hashing, scorer])


def judge_quality(docs: DataFrame, threshold: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...) with ``quality`` (0 to 1) and ``good`` (at least ``threshold``).

    Columns of these names are replaced.  Empty and NULL texts have nothing
    against them and get the quality of a text without terms.  Every text is
    good with quality 1 if there is nothing to tell good from poor by.
    """
    scorer = train_scorer(docs, training_rows)
    if scorer is None:
        return docs.withColumns({"quality": F.lit(1.0), "good": F.lit(True)})
    scored = scorer.transform(with_terms(docs.select(F.struct(*docs.columns).alias("row"), "text")))
    judged = scored.select("row.*", vector_to_array("probability")[1].alias("_quality"))
    return judged.withColumns({"quality": F.col("_quality"), "good": F.col("_quality") >= threshold}).drop("_quality")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, quality, good) of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "quality", "good")
