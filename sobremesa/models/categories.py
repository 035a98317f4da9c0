"""Predict dish categories from their text with multinomial naive Bayes.

Categories are free text and the vocabulary grows with the catalog, so the model is stored as two tables
instead of a single-machine matrix. Training is a count aggregation, and scoring is a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sobremesa.functions.text import tokens
from sobremesa.functions.times import timestamp_literal
from sobremesa.sources import Source, Store, open_source
from sobremesa.sources.scratch import materialize

# Additive smoothing: the pseudocount for every word in every category.
SMOOTHING = 0.5
# Longer vectors are split across rows, so row size stays bounded as the number of categories grows.
LIFTS_PER_ROW = 16

_WORDS_TABLE = (
    "models/category_suggestions/words",
    "word string, lifts array<struct<suggested: string, lift: double>>",
)
_CATEGORIES_TABLE = (
    "models/category_suggestions/categories",
    "suggested string, prior double, unseen double",
)


def _explode_words(dishes: DataFrame, *columns: str) -> DataFrame:
    """Return one row per dish and distinct word, treating name and description words as separate features."""
    name_tokens = F.transform(
        tokens("nombre"), lambda token: F.concat(F.lit("nombre:"), token)
    )
    description_tokens = F.coalesce(tokens("descripcion"), F.array())
    return dishes.select(
        *columns,
        F.explode(F.array_union(name_tokens, description_tokens)).alias("word"),
    )


def fit(dishes: DataFrame, store: Store) -> None:
    """Train on dishes with a ``label`` and save the model.

    A word's log-probability in a category is the category's ``unseen`` baseline plus the word's ``lift``,
    so each word needs only a sparse vector of lifts for the categories in which it occurs.
    """
    dishes = dishes.withColumnRenamed("label", "suggested")
    word_counts = materialize(
        _explode_words(dishes, "suggested").groupBy("word", "suggested").count()
    )
    vocab_size = word_counts.agg(F.count_distinct("word")).scalar()
    num_examples = dishes.agg(F.count("*")).scalar()
    categories = (
        dishes.groupBy("suggested")
        .count()
        .join(
            word_counts.groupBy("suggested").agg(F.sum("count").alias("words")),
            "suggested",
            "left",
        )
        .select(
            "suggested",
            (F.col("count") / num_examples).alias("prior"),
            (-F.log(F.col("words") / SMOOTHING + vocab_size)).alias("unseen"),
        )
    )
    lifts = word_counts.select(
        "word", "suggested", F.log1p(F.col("count") / SMOOTHING).alias("lift")
    )
    lift_index = (
        F.row_number().over(Window.partitionBy("word").orderBy("suggested")) - 1
    )
    vectors = (
        lifts.withColumn("part", F.floor(lift_index / LIFTS_PER_ROW))
        .groupBy("word", "part")
        .agg(F.collect_list(F.struct("suggested", "lift")).alias("lifts"))
        .drop("part")
    )
    store.write_all({_WORDS_TABLE[0]: vectors, _CATEGORIES_TABLE[0]: categories})


def suggest_categories(dishes: DataFrame, store: Store) -> DataFrame:
    """Add the ``suggested`` category and its ``confidence`` using the saved model.

    Candidates are categories that share a word with the dish. If none does, the most frequent category is used.
    """
    words = store.read(*_WORDS_TABLE)
    categories = store.read(*_CATEGORIES_TABLE)
    dish_window = Window.partitionBy("id")
    # Shuffle the vectors as arrays, then explode and sum them within each dish's partition.
    scores = (
        _explode_words(dishes, "id")
        .join(words, "word")
        .withColumn("nth_word", F.dense_rank().over(dish_window.orderBy("word")))
        .withColumn("known", F.max("nth_word").over(dish_window))
        .select("id", "known", F.inline("lifts"))
        .groupBy("id", "known", "suggested")
        .agg(F.sum("lift").alias("lift"))
        .join(categories, "suggested")
        .selectExpr(
            "id",
            "struct(round(ln(prior) + known * unseen + lift, 9) AS fit, suggested) AS option",
        )
    )
    predictions = (
        scores.withColumn("best", F.max("option").over(dish_window))
        .groupBy("id", "best")
        .agg(
            F.expr(
                "struct(1 / sum(exp(option.fit - best.fit)) AS confidence, best.suggested AS suggested) AS choice"
            )
        )
    )
    majority_class = categories.agg(
        F.expr("max(struct(prior AS confidence, suggested))")
    ).scalar()
    return (
        dishes.join(predictions, "id", "left")
        .withColumn("choice", F.coalesce("choice", majority_class))
        .select(
            *dishes.columns,
            "choice.suggested",
            F.round("choice.confidence", 9).alias("confidence"),
        )
    )


def category_suggestions(
    spark: SparkSession,
    source: str | Source,
    output: str | None = None,
    *,
    cut: str = "2023-12-20",
    train: bool = True,
) -> DataFrame:
    """Suggest categories for dishes that are unlabelled or created on or after ``cut``, training on the rest."""
    store = Store(spark, output)
    label = F.nullif(F.lower(F.trim("categoria")), F.lit(""))
    dishes = open_source(spark, source)["menus"].withColumn("label", label)
    is_training_example = F.isnotnull("label") & (
        F.col("fecha_creacion") < timestamp_literal(cut)
    )
    if train:
        fit(dishes.where(is_training_example), store)
    suggestions = suggest_categories(dishes.where(~is_training_example), store)
    store.write(
        "category_suggestions",
        suggestions.selectExpr("id AS menu_id", "label", "suggested", "confidence"),
    )
    stored = store.read("category_suggestions")
    accuracy = stored.selectExpr(
        "count(label) AS labelled", "avg(int(suggested = label)) AS accuracy"
    )
    store.report("category_suggestions", accuracy.first().asDict())
    return stored
