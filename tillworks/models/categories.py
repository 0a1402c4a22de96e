"""Category prediction for uncategorized items, trained on the names of categorized items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.text import ascii_lower
from tillworks.operators.joins import lookup
from tillworks.plans.masters import get_current_items
from tillworks.sources.extracts import Extracts
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import TableSpec, store

TEST_FRACTION = 0.2

# Additive smoothing: the pseudocount per word and category, and the assumed vocabulary size.
SMOOTHING = 0.5
ASSUMED_VOCABULARY_SIZE = 2**17

# Words in more categories than this are treated as common. This affects performance only.
MAX_CATEGORIES_OF_RARE_WORD = 64

CATEGORY_PROPOSALS = TableSpec(
    "category_proposals",
    "item_id BIGINT, category STRING, data_role STRING, predicted STRING",
    key=("item_id",),
)


def with_data_roles(items: DataFrame, seed: int) -> DataFrame:
    """Mark uncategorized items 'fill' and split the rest reproducibly into 'train' and 'test'."""
    uniform_hash = F.xxhash64(F.lit(seed), "item_id") / 2.0**64 + 0.5
    role = F.when(F.col("category").isNull(), "fill").when(
        uniform_hash < TEST_FRACTION, "test"
    )
    return items.withColumn("data_role", role.otherwise("train"))


def predict_categories(training: DataFrame, items: DataFrame) -> DataFrame:
    """Add a `predicted` category to `items`, using naive Bayes on the words in their names.

    The model is a table of counts per word and category, applied with joins, so it scales to any
    number of either. Every category containing any word of a name is scored on the full name.
    Names with no known words fall back to the largest category.

    A category that matches only common words has the same score for all names with the same word
    count and common words. These are scored once per group, and the best is each name's candidate.
    """
    size_aggs = [
        F.count("*").alias("n_items"),
        F.sum(F.size(_tokenize_name())).alias("n_words"),
    ]
    categories = materialize(training.groupBy("category").agg(*size_aggs))
    largest = categories.orderBy(F.desc("n_items"), "category").first()
    word = F.explode("words").alias("word")
    counts = training.withColumn("words", _tokenize_name()).select("category", word)
    counts = materialize(counts.groupBy("word", "category").count())
    names = items.select("item_id", _tokenize_name().alias("words"))
    names = names.select("item_id", F.size("words").alias("name_words"), word)

    # Start by scoring every word as unseen in the category, then add a gain for each match.
    # There is no class prior, as smoothing already favours large categories.
    unseen_score = _log_likelihood(F.lit(0))
    gain = _log_likelihood(F.col("count")) - unseen_score
    model = lookup(counts, categories, "category", "inner")
    model = model.select(
        "word", "category", unseen_score.alias("unseen"), gain.alias("gain")
    )
    common_words = (
        counts.groupBy("word")
        .count()
        .filter(F.col("count") > MAX_CATEGORIES_OF_RARE_WORD)
    )
    matches = _join_word_scores(names, model, materialize(common_words.select("word")))
    predictions = _select_top_categories(matches, "item_id").withColumnRenamed(
        "category", "predicted"
    )
    predicted = F.coalesce("predicted", F.lit(largest and largest.category))
    return items.join(predictions, "item_id", "left").withColumn("predicted", predicted)


def item_category_fill(
    spark: SparkSession, source_dir: str, schema_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Predict a category for each item from its name, mainly to fill in missing categories.

    Use the held-out 'test' rows to evaluate accuracy. Predictions are written to a separate table,
    and the catalog is not modified.
    """
    items = get_current_items(Extracts(spark, source_dir)["item_records"])
    items = materialize(
        with_data_roles(items.select("item_id", "item_name", "category"), seed)
    )
    proposals = predict_categories(items.filter(F.col("data_role") == "train"), items)
    return store(proposals, CATEGORY_PROPOSALS, schema_dir)


def _join_word_scores(
    names: DataFrame, model: DataFrame, common_words: DataFrame
) -> DataFrame:
    """Join each name's words to their model scores for every candidate category."""
    if common_words.isEmpty():
        return lookup(names, model, "word", "inner")
    rare_matches = lookup(
        lookup(names, common_words, "word", "left_anti"), model, "word", "inner"
    )
    common_tokens = materialize(lookup(names, common_words, "word", "left_semi"))
    key = ["name_words", "words"]
    words = F.sort_array(F.collect_list("word")).alias("words")
    signatures = common_tokens.groupBy("item_id", "name_words").agg(words)
    signature_words = (
        signatures.select(*key).distinct().withColumn("word", F.explode("words"))
    )
    top_common = lookup(
        signatures,
        _select_top_categories(lookup(signature_words, model, "word", "inner"), *key),
        key,
    )
    candidates = top_common.select("item_id", "category").union(
        rare_matches.select("item_id", "category")
    )
    candidate_words = lookup(candidates.distinct(), common_tokens, "item_id", "inner")
    return rare_matches.unionByName(
        lookup(candidate_words, model, ["word", "category"], "inner")
    )


def _select_top_categories(matches: DataFrame, *name: str) -> DataFrame:
    """Return the highest-scoring `category` per group, grouping by the columns in `name`."""
    score = F.max(F.col("name_words") * F.col("unseen")) + F.sum("gain")
    scores = matches.groupBy(*name, "category").agg(score.alias("score"))
    return scores.groupBy(*name).agg(_argmax_category(F.col("score")))


def _tokenize_name() -> Column:
    name = ascii_lower(F.coalesce("item_name", F.lit("")))
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _log_likelihood(count: Column) -> Column:
    """Return the smoothed log-likelihood as a decimal, so summation order cannot affect scores."""
    probability = (count + SMOOTHING) / (
        F.col("n_words") + SMOOTHING * ASSUMED_VOCABULARY_SIZE
    )
    return F.log(probability).cast("decimal(8,6)")


def _argmax_category(score: Column) -> Column:
    return F.min(F.struct(-score, "category"))["category"].alias("category")
