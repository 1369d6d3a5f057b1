"""Quality rules: fixed minimums, then robust multivariate outliers per language and source.

Each text gets a vector of transformed statistics. Per stratum, the
minimum-covariance-determinant estimate finds the centre and spread of the
tightest part of the documents, which junk cannot pull towards itself, and texts
whose Mahalanobis distance from it is too large are rejected. A stratum's estimate is
blended with its language's, and that with the whole corpus's, as if some documents
came from there: the fewer documents a stratum has, the less it decides by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsight.llm.common import WORD, join_groups, keep_documents, let, stored

#: Transformed statistics and the least spread each is taken to have. A stratum
#: whose documents (nearly) all share a value would otherwise reject any other value.
STATISTICS = {
    "log_words": 0.3,
    "log_word_length": 0.05,
    "symbol_share": 0.02,
    "mark_share": 0.02,
    "repeat_share": 0.1,
}
_MARKS = r"[\x21-\x40\x5B-\x60\x7B-\x7E]"
_SYMBOLS = "[#*$%&|<>]"
#: Words in the windows that show repetition.
_WINDOW = 8


def _covered(positions: Column) -> Column:
    """Words covered by windows that start at these ascending positions."""
    steps = F.transform(
        positions, lambda p, i: F.least(F.lit(_WINDOW), F.coalesce(F.get(positions, i + 1), p + _WINDOW) - p)
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """Words lying in 8-word windows that occur twice or more in the text."""

    def repeats(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["w"] == x["w"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["w"] == x["w"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(starts, _covered)
        )

    def in_windows(hashes: Column) -> Column:
        last = F.size(hashes) - _WINDOW
        windows = F.transform(
            F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(_WINDOW)])
        )
        return F.when(last > 0, let(windows, repeats)).otherwise(F.lit(0))

    return let(F.transform(words, lambda w: F.xxhash64(w)), in_windows).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts per document over its whole text; NULL text has none."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    counts = let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        "doc_id", "lang", "source",
        counts.alias("counts"),
        F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(_MARKS)).cast("long").alias("n_marks"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "counts.*").drop("counts")


def _mean(name: str) -> str:
    return f"mean_{name}"


def _factor(row: int, column: int) -> str:
    return f"factor_{row}_{column}"


def _spread_factors(groups: DataFrame) -> DataFrame:
    """Cholesky factor of each stratum's covariance, one column per entry of the lower triangle."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            left = F.col(f"cov_{i}_{j}")
            for k in range(j):
                left = left - F.col(_factor(i, k)) * F.col(_factor(j, k))
            entry = F.sqrt(left) if i == j else left / F.col(_factor(j, j))
            groups = groups.withColumn(_factor(i, j), entry)
    return groups


def _estimate(rows: DataFrame) -> DataFrame:
    """Means and covariances of each stratum, with the least spread added."""
    names = list(STATISTICS)
    means = [F.avg(n).alias(_mean(n)) for n in names]
    spread = [
        (F.covar_pop(names[i], names[j]) + F.lit(STATISTICS[names[i]] ** 2 if i == j else 0.0)).alias(f"cov_{i}_{j}")
        for i in range(len(names)) for j in range(i + 1)
    ]
    return rows.groupBy("stratum").agg(*means, *spread)


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its stratum's centre."""
    near = join_groups(rows, _spread_factors(groups), "stratum", "doc_id")
    for i, name in enumerate(STATISTICS):
        left = F.col(name) - F.col(_mean(name))
        for k in range(i):
            left = left - F.col(_factor(i, k)) * F.col(f"z_{k}")
        near = near.withColumn(f"z_{i}", left / F.col(_factor(i, i)))
    squares = [F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(STATISTICS))]
    return near.select(*rows.columns, sum(squares[1:], squares[0]).alias("distance"))


def _tightest(rows: DataFrame, share: float) -> DataFrame:
    """The given share of each stratum's rows, nearest to its centre."""
    limits = rows.groupBy("stratum").agg(F.percentile_approx("distance", share, 10_000).alias("limit"))
    return join_groups(rows, limits, "stratum", "doc_id").where("distance <= limit").drop("limit", "distance")


def robust_estimates(rows: DataFrame, share: float = 0.75, steps: int = 3) -> DataFrame:
    """Minimum-covariance-determinant estimate of each ``stratum``, with its number of documents.

    Starts from the rows nearest to the medians, then repeats: estimate centre
    and covariance from the tightest ``share`` of rows, and pick that share anew.
    Each step lowers the determinant. Covariances are scaled so that the median
    distance is that of a normal distribution.
    """
    names = list(STATISTICS)
    medians = rows.groupBy("stratum").agg(*[F.percentile_approx(n, 0.5, 10_000).alias(f"mid_{n}") for n in names])
    medians = stored(medians, "quality_medians")
    centred = join_groups(rows, medians, "stratum", "doc_id")
    first = [F.pow((F.col(n) - F.col(f"mid_{n}")) / F.lit(least * 3), F.lit(2.0)) for n, least in STATISTICS.items()]
    subset = _tightest(centred.select(*rows.columns, sum(first[1:], first[0]).alias("distance")), share)
    for _ in range(steps):
        groups = stored(_estimate(subset), "quality_estimates")
        measured = _with_distance(rows, groups)
        subset = _tightest(measured, share)
    middle = measured.groupBy("stratum").agg(
        F.percentile_approx("distance", 0.5, 10_000).alias("middle"), F.count("*").alias("documents")
    )
    expected = len(names) * (1 - 2 / (9 * len(names))) ** 3  # median of a chi-squared variable
    factor = F.greatest(F.col("middle") / F.lit(expected), F.lit(1e-9))
    scaled = [(F.col(c) * factor).alias(c) if c.startswith("cov_") else c for c in groups.columns]
    return groups.join(middle, "stratum").select(*scaled, "documents")


def _blended(groups: DataFrame, wider: DataFrame, prior_documents: int) -> DataFrame:
    """``groups``, each as if ``prior_documents`` more documents followed the estimate of the stratum it lies ``within``."""
    estimates = [c for c in wider.columns if c.startswith(("mean_", "cov_"))]
    around = wider.select(F.col("stratum").alias("within"), *[F.col(c).alias(f"wider_{c}") for c in estimates])
    own = F.col("documents") / (F.col("documents") + prior_documents)
    mixed = [(own * F.col(c) + (1 - own) * F.col(f"wider_{c}")).alias(c) for c in estimates]
    return groups.join(around, "within").select("stratum", *mixed)


def judge_quality(docs: DataFrame, max_distance: float = 100.0, prior_documents: int = 100) -> DataFrame:
    """Count each text's statistics and say whether the document is kept.

    Returns one row per input row: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 20 words, or over 30% of them
    repeated), kept, distance (NULL where base_failed). Documents are judged against
    their language and source, whose estimate counts ``prior_documents`` more documents
    like those of the whole language, and a language's as many like those of the whole
    corpus. NULL text fails the base; NULL languages and sources form groups of their own. An empty table
    gives an empty result; other columns are ignored.
    """
    counted = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    counted = stored(counted, "text_statistics")
    good = counted.where("not base_failed")
    language = F.concat(F.lit("\x02"), F.coalesce("lang", F.lit("\x01")))
    home = F.concat_ws("\x00", language, F.coalesce("source", F.lit("\x01")))
    corpus = F.lit("\x03")
    vectors = good.select(
        "doc_id", home.alias("stratum"), language.alias("language"),
        F.log(F.col("n_words")).alias("log_words"),
        F.log(F.col("word_chars") / F.col("n_words")).alias("log_word_length"),
        (F.col("n_symbols") / F.col("word_chars")).alias("symbol_share"),
        (F.col("n_marks") / F.col("word_chars")).alias("mark_share"),
        (F.col("n_repeat_words") / F.col("n_words")).alias("repeat_share"),
    )
    strata = F.explode(F.array("stratum", "language", corpus)).alias("stratum")
    estimates = stored(robust_estimates(vectors.select("doc_id", *STATISTICS, strata)), "quality_strata")
    homes = vectors.select("stratum", F.col("language").alias("within")).distinct()
    languages = homes.select(F.col("within").alias("stratum"), corpus.alias("within")).distinct()
    languages = _blended(estimates.join(languages, "stratum"), estimates, prior_documents)
    homes = stored(_blended(estimates.join(homes, "stratum"), languages, prior_documents), "quality_strata")
    measured = _with_distance(vectors, homes)
    verdict = measured.groupBy("doc_id").agg(
        F.max("distance").alias("distance"), F.max(F.col("distance") > max_distance).alias("far")
    ).withColumnRenamed("doc_id", "_judged_id")
    judged = counted.join(verdict, counted["doc_id"].eqNullSafe(verdict["_judged_id"]), "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~F.coalesce("far", F.lit(False))).alias("kept"),
        F.when(~F.col("base_failed"), F.col("distance")).alias("distance"),
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the rejected documents; all columns stay."""
    return keep_documents(docs, judge_quality(docs, **options).where("kept").select("doc_id").distinct())
