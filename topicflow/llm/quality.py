"""Quality of documents: a text classifier's evidence, weighed with what is known of the document's site and section."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.words import parts_of, words_of
from topicflow.session import fresh_path, ship_package, write_table

MAX_LABELLED = 20_000
MIN_DEVIATIONS = 3
SYMBOLS, CAPITALS = b"#$%&*!|<>{}[]=~^\\_", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def traits(text: str | None) -> set[str]:
    """The different words of a text, and its shares of symbols, capitals and repeated words in steps of 5 %."""
    found: set[bytes] = set()
    words = size = symbols = capitals = 0
    for part in parts_of(text):
        data, new = part.encode("utf-8", "surrogatepass"), words_of(part)
        found.update(new)
        words, size = words + len(new), size + len(data)
        symbols += len(data) - len(data.translate(None, SYMBOLS))
        capitals += len(data) - len(data.translate(None, CAPITALS))
    shares = ("symbols", symbols, size), ("capitals", capitals, size), ("repeats", words - len(found), words)
    steps = {f"{name} {20 * part // max(1, whole)}" for name, part, whole in shares}
    return steps | set(b" ".join(found).decode("utf-8", "replace").split(" "))


def fit_text_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_labelled: int = MAX_LABELLED) -> tuple[float, dict[str, float]]:
    """Intercept and trait weights of a logistic model of ``labels`` (id, good).

    It is fitted on at most ``max_labelled`` labelled documents, those with the smallest id hashes, and on
    the traits whose shares of good documents and of others differ, in logarithms, by more than
    MIN_DEVIATIONS standard errors. If the labels name one class only, there are no weights and the
    intercept stands for this class (good without any labels).
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = labels.where("id is not null and good is not null").groupBy("id").agg(F.min("good").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([list(traits(text.as_py())) for text in batch.column(0)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found, batch.column(1)], ["traits", "label"])

    sample = texts.select("text", F.col("good").cast("double").alias("label")).mapInArrow(run, "traits array<string>, label double")
    sample = write_table(sample, fresh_path(spark, "labelled-traits"))
    good, bad = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not (good and bad):
        return (-20.0 if bad else 20.0), {}
    counts = sample.select(F.explode("traits").alias("trait"), "label").groupBy("trait").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    apart = F.ln((F.col("good") + 0.5) / (good + 1)) - F.ln((F.col("bad") + 0.5) / (bad + 1))
    error = F.sqrt(1 / (F.col("good") + 0.5) + 1 / (F.col("bad") + 0.5))
    telling = [r[0] for r in counts.where(F.abs(apart) > MIN_DEVIATIONS * error).select("trait").collect()]
    if not telling:
        return math.log(good / bad), {}
    words = CountVectorizerModel.from_vocabulary(sorted(telling), inputCol="traits", outputCol="features").setBinary(True)
    model = LogisticRegression(regParam=0.001, maxIter=30).fit(words.transform(sample).select("features", "label"))
    return float(model.intercept), dict(zip(words.vocabulary, model.coefficients.toArray().tolist()))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.ln(p / (1 - p))


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    section_col: str = "lang",
    min_probability: float = 0.5,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """(id, text_probability, site_probability, probability, kept) for each row of ``docs``.

    text_probability is the classifier's for the document alone. Grouped sums of it over all documents
    give each site and each section of a site its posterior: a section's mean is drawn towards its
    site's, and a site's towards the mean of all, the more so the fewer documents it has. How strongly
    follows from how much the sites differ beyond chance. The posterior's odds relative to the mean of
    all then shift the document's odds. Null sites and sections are groups of their own; a null text
    counts as empty; ids may be null or repeat.
    """
    spark = docs.sparkSession
    intercept, weights = fit_text_quality(docs, labels, id_col, text_col, max_labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [intercept + sum(map(weights.get, traits(text.as_py()), repeat(0.0))) for text in batch.column(3)]
            p = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(p, pa.float64())], ["id", "site", "section", "p"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.col(section_col).alias("section"), F.col(text_col).alias("text"))
    kinds = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in ("id", "site", "section"))
    rows = write_table(rows.mapInArrow(score, f"{kinds}, p double"), fresh_path(spark, "text-quality"))
    sections = rows.groupBy("site", "section").agg(F.sum("p").alias("good"), F.count("*").alias("n"))
    sections = write_table(sections, fresh_path(spark, "section-quality"))
    sites = sections.groupBy(F.col("site").alias("whole_site")).agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    whole = sites.agg(F.sum("site_good").alias("good"), F.sum("site_n").alias("n"), F.count("*").alias("sites"), F.sum(F.col("site_good") ** 2 / F.col("site_n")).alias("squares")).first()
    mean = whole["good"] / whole["n"] if whole["n"] else 0.5
    chance = mean * (1 - mean)
    between = (whole["squares"] / whole["n"] - mean**2 - chance * whole["sites"] / whole["n"]) if whole["n"] else 0.0
    prior = min(1e6, max(1.0, chance / between - 1)) if between > 0 else 1e6  # documents that the prior is worth
    site_mean = (F.col("site_good") + prior * mean) / (F.col("site_n") + prior)
    known = sections.join(sites, F.col("site").eqNullSafe(F.col("whole_site"))).select(
        F.col("site").alias("known_site"), F.col("section").alias("known_section"), ((F.col("good") + prior * site_mean) / (F.col("n") + prior)).alias("site_probability")
    )
    out = rows.join(known, F.col("site").eqNullSafe(F.col("known_site")) & F.col("section").eqNullSafe(F.col("known_section")))
    odds = _logit(F.col("p")) + _logit(F.col("site_probability")) - _logit(F.lit(float(mean)))
    out = out.withColumn("probability", 1 / (1 + F.exp(-odds)))
    return out.select("id", F.col("p").alias("text_probability"), "site_probability", "probability", (F.col("probability") >= min_probability).alias("kept"))
