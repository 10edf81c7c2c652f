"""Text analysis of review terms, bigrams and tags.

Common terms are hot keys, so counts are pre-aggregated per review and per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    size,
    spark_partition_id,
    transform,
    trim,
)

from starloom.functions.text import (
    STOP_WORDS,
    STOP_WORDS_BY_LANGUAGE,
    is_stop_word,
    remove_stop_words_by_language,
    tokenize,
)
from starloom.operators.joins import skew_join
from starloom.operators.selection import top_per_group
from starloom.reviews.current import STARS, current_reviews, valid_rating
from starloom.sources.scratch import materialize

# Sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_TASKS = 512


def explode_tokens(reviews: DataFrame) -> DataFrame:
    """Explode each input row into one row per token, with its zero-based position."""
    return reviews.select(
        "row_id", posexplode(tokenize("text")).alias("token_no", "token")
    )


def without_stop_words(
    reviews: DataFrame,
    stop_words: Mapping[str, Collection[str]] = STOP_WORDS_BY_LANGUAGE,
) -> DataFrame:
    """Remove language-specific stop words from each row and count the kept and dropped tokens."""
    filtered_tokens = remove_stop_words_by_language("tokens", col("lang"), stop_words)
    return (
        reviews.select("row_id", _language(), tokenize("text").alias("tokens"))
        .withColumn("kept", filtered_tokens)
        .select(
            "row_id",
            "lang",
            array_join("kept", " ").alias("kept_words"),
            array_size("kept").alias("kept_count"),
            (array_size("tokens") - array_size("kept")).alias("dropped_count"),
        )
    )


def term_frequencies(
    reviews: DataFrame, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return occurrence count, review count and mean rating per language and term."""
    current = current_reviews(
        reviews, _language(), valid_rating().alias("rating"), "text"
    )
    return (
        _terms(current, stop_words)
        .groupBy("id", "lang", "rating", "term")
        .count()
        .groupBy("lang", "term")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("review_count"),
            avg("rating").alias("mean_rating"),
        )
    )


def phrases(
    reviews: DataFrame, min_reviews: int = 3, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return bigrams without stop words that occur in at least `min_reviews` reviews.

    `lift` is the ratio of observed occurrences to those expected if the words were independent.
    """
    word_cols = ["first_word", "second_word"]
    first, second = map(col, word_cols)
    next_tokens = F.slice("first_word", 2, size("first_word"))
    counts = materialize(
        current_reviews(reviews, "text")
        .select("id", tokenize("text").alias("first_word"))
        .withColumn("second_word", next_tokens)
        .select("id", inline(arrays_zip(*word_cols)))
        .where(second.isNotNull())
        .where(~is_stop_word(first, stop_words) & ~is_stop_word(second, stop_words))
        .groupBy("id", *word_cols)
        .count()
        .groupBy(*word_cols)
        .agg(count("*").alias("review_count"), F.sum("count").alias("occurrences"))
    )
    total_count = F.sum("occurrences").cast("double")
    bigrams = counts.where(col("review_count") >= min_reviews)
    for key in word_cols:
        bigrams = skew_join(
            bigrams, counts.groupBy(key).agg(total_count.alias(f"as_{key}")), key
        )
    marginal_product = col("as_first_word") * col("as_second_word")
    lift = col("occurrences") * counts.agg(total_count).scalar() / marginal_product
    return bigrams.select(*counts.columns, lift.alias("lift"))


def product_keywords(
    reviews: DataFrame, top_n: int = 5, stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Return each product's `top_n` terms by TF-IDF, treating all its reviews as one document."""
    current = current_reviews(reviews, "product_id", "text").where(
        col("product_id").isNotNull()
    )
    counts = materialize(
        _terms(current, stop_words)
        .groupBy("product_id", "term")
        .agg(count("*").alias("occurrences"))
    )
    product_count = counts.agg(count_distinct("product_id")).scalar()
    doc_frequencies = counts.groupBy("term").agg(count("*").alias("products"))
    scored = skew_join(counts, doc_frequencies, "term").withColumn(
        "score", col("occurrences") * ln(product_count / col("products"))
    )
    # Round to nine decimals so mathematically equal scores tie despite floating-point error.
    order_by = [F.round("score", 9).desc(), "term"]
    ranked = top_per_group(scored, ["product_id"], order_by, top_n, "term_rank")
    return ranked.select("product_id", "term_rank", "term", "occurrences", "score")


def frequent_terms(
    reviews: DataFrame,
    min_share: float = 0.005,
    tolerance: float = 0.001,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Find terms with a relative frequency of at least `min_share` using a fixed-size sketch.

    Terms below `min_share - tolerance` are never returned, and the error in each count is at most
    `tolerance / 2 * total_tokens`.
    """
    if not 0 < tolerance < min_share:
        raise ValueError("tolerance must lie between 0 and min_share")
    # A frequent-items sketch with m counters has an error bound of 3.5 / m of the total count.
    num_counters = ceil(3.5 / (tolerance / 2))
    max_terms = ceil(1 / (min_share - tolerance / 2))
    sketch = expr(f"approx_top_k_accumulate(term, {num_counters})")
    merge_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_terms = expr(f"approx_top_k_estimate({merge_sql}, {max_terms})")
    return (
        _terms(reviews, stop_words)
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(sketch.alias("sketch"), count("*").alias("tokens"))
        # Group by a constant: on empty input, a global aggregate merges zero sketches and fails.
        .groupBy(lit("all"))
        .agg(top_terms.alias("leaders"), F.sum("tokens").alias("total_tokens"))
        .select(inline("leaders").alias("term", "approx_occurrences"), "total_tokens")
        .where(
            col("approx_occurrences")
            >= (min_share - tolerance / 2) * col("total_tokens")
        )
    )


def tag_summary(reviews: DataFrame) -> DataFrame:
    """Count reviews by tag, source and rating. Reviews with no non-blank tag get a null tag."""
    normalized_tags = transform("tags", lambda tag: trim(lower(tag)))
    tags = array_distinct(F.filter(normalized_tags, lambda tag: tag != ""))
    return (
        current_reviews(reviews, "tags", "meta.source", "rating")
        .withColumn("tag", explode_outer(tags))
        .groupBy("tag", "source")
        .agg(
            count("*").alias("review_count"),
            *[
                count_if(col("rating") == stars).alias(f"stars_{stars}")
                for stars in STARS
            ],
            count_if(valid_rating().isNull()).alias("unrated"),
        )
    )


def _language() -> Column:
    return lower("meta.lang").alias("lang")


def _terms(reviews: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return one row per `term` occurrence, excluding stop words."""
    terms = reviews.withColumn("term", explode(tokenize("text")))
    return terms.where(~is_stop_word(col("term"), stop_words))
