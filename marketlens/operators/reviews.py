"""Review handling: how fast reviews are answered and how often they carry a comment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import expressions as E
from marketlens.functions.text import without_accents
from marketlens.operators.base import attach_scalars
from marketlens.sources.store import written
from marketlens.sources.tables import Tables


def review_response_time(t: Tables) -> DataFrame:
    """Per review score as stored: reviews, answered reviews, mean hours to answer, share with a comment.

    Review rows are unique, so they are aggregated as stored. A comment is a message
    that is not NULL and not blank.
    """
    r = t.order_reviews
    wait = E.micros_between("review_creation_date", "review_answer_timestamp")
    commented = F.col("review_comment_message").isNotNull() & (F.length(F.trim("review_comment_message")) > 0)
    agg = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(wait).alias("answered"),
        E.sum_micros(wait).alias("wait_sum"),
        F.count_if(commented).alias("commented"),
    )
    return agg.select(
        F.col("review_score").cast("int").alias("review_score"),
        F.col("reviews").cast("long"),
        F.col("answered").cast("long"),
        E.round_ratio(F.col("wait_sum"), F.col("answered") * F.lit(E.MICROS_PER_HOUR), 1).alias("avg_response_hours"),
        E.pct(F.col("commented"), F.col("reviews")).alias("pct_with_comment"),
    ).orderBy(F.col("review_score").asc_nulls_last())


def review_words(t: Tables) -> DataFrame:
    """Each word of review texts: the reviews that contain it, their mean score, and how far that is from
    the mean score of all reviews with a text. Words of complaint have a negative gap.

    Words are runs of letters in lower case without accents. Reviews without a score from 1 to 5 don't
    count. Texts are cleaned once and written.
    """
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    scored = t.order_reviews.where(F.col("review_score").between(1, 5)).select(F.col("review_score").cast("long").alias("score"), text.alias("text"))
    words = F.array_distinct(F.regexp_extract_all(without_accents(F.lower("text")), F.lit(r"(\p{L}+)"), 1))
    reviews = written(scored.where("text != ''").select("score", words.alias("words")).where(F.size("words") > 0), "review-words")
    per_word = reviews.select("score", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("avg_review_score"))
    overall = reviews.agg(F.avg("score").alias("mean"))
    return attach_scalars(per_word, overall).select("word", "reviews", "avg_review_score", (F.col("avg_review_score") - F.col("mean")).alias("score_gap"))
