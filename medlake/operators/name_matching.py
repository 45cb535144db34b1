"""Products whose names are most like a free description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.session import write_checkpoint

#: Similarities that differ by less are ties.
TIE = 1e-9
#: Words of more names than this, among those with the same digits, are common.
COMMON = 100


def _words(text: Column) -> Column:
    """Distinct runs of ASCII letters, digits and dots, in capitals, sorted."""
    capitals = F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.array_sort(F.array_distinct(F.regexp_extract_all(capitals, F.lit(r"[A-Z0-9.]+"), F.lit(0))))


def _weight(words: Column) -> Column:
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + word["weight"])


def most_similar_names(descriptions: DataFrame, names: DataFrame) -> DataFrame:
    """For each distinct ``description``, the products with a name most like it.

    ``names`` has ``product_rxcui`` and ``name``.  Only names with exactly the same
    words with digits are compared, so strengths agree.  Similarity is the weight of
    the words in both by the weight of those in either; a word weighs more the fewer
    names have it.  Returns ``description``, ``product_rxcui``, ``similarity``;
    descriptions like no name are left out.

    Names that share a rare word with a description are compared one by one.  Of the
    others only the lightest with the same common words can be the best, so that the
    work grows with the texts and not with the pairs of one strength.
    """
    names = names.where("name IS NOT NULL").select("product_rxcui", "name").distinct()
    described = descriptions.where("description IS NOT NULL").select("description").distinct()
    distinct_names = names.select("name").distinct().withColumn("words", _words(F.col("name")))
    n_names = distinct_names.agg(F.count("*")).scalar()
    found = distinct_names.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))

    def weighted(texts: DataFrame, text: str) -> DataFrame:
        """The texts with their weighted words and the words that have digits."""
        each = texts.select(text, F.explode(_words(F.col(text))).alias("word")).join(found, "word", "left").withColumn("n_names", n_names)
        weight = 1 + F.log((F.col("n_names") + 1) / (F.coalesce("n", F.lit(0)) + 1))
        return each.groupBy(text).agg(F.array_sort(F.collect_list(F.struct("word", weight.alias("weight")))).alias(f"{text}_words")).withColumn(
            "digits", F.array_join(F.filter(F.transform(f"{text}_words", lambda w: w["word"]), lambda w: w.rlike("[0-9]")), " ")
        )

    best = _best_pairs(write_checkpoint(weighted(described, "description")), write_checkpoint(weighted(distinct_names, "name")))
    return best.join(names, "name").groupBy("description", "product_rxcui").agg(F.max("similarity").alias("similarity"))


def _common_words(named: DataFrame) -> DataFrame:
    """``digits`` and ``word``: words of more than ``COMMON`` names with the same digits."""
    words = named.select("digits", F.explode("name_words.word").alias("word"))
    return words.groupBy("digits", "word").agg(F.count("*").alias("n")).where(F.col("n") > COMMON).select("digits", "word")


def _sharing_rare_words(described: DataFrame, named: DataFrame, common: DataFrame) -> DataFrame:
    """Pairs ``description``, ``name`` with the same digits and a word that is not common among them."""
    rare = named.select("digits", "name", F.explode("name_words.word").alias("word")).join(common, ["digits", "word"], "left_anti")
    words = described.select("digits", "description", F.explode("description_words.word").alias("word"))
    return words.join(rare, ["digits", "word"]).select("description", "name").distinct()


def _best_pairs(described: DataFrame, named: DataFrame) -> DataFrame:
    """``description``, ``name`` and ``similarity`` of the most similar names of each description."""

    def similarity(words: str, weight: Column) -> Column:
        both = _weight(F.array_intersect("description_words", words))
        return both / (_weight(F.col("description_words")) + weight - both)

    def compared(pairs: DataFrame) -> DataFrame:
        return pairs.join(described, "description").join(named.drop("digits"), "name").select(
            "description", "name", similarity("name_words", _weight(F.col("name_words"))).alias("similarity")
        )

    common = write_checkpoint(_common_words(named))
    sharing = write_checkpoint(compared(_sharing_rare_words(described, named, common)))
    with_common = named.select("digits", "name", _weight(F.col("name_words")).alias("weight"), F.explode("name_words").alias("each")).join(
        common.withColumnRenamed("word", "common"), (F.col("each.word") == F.col("common")) & (named["digits"] == common["digits"])
    ).groupBy(named["digits"], "name", "weight").agg(F.array_sort(F.collect_list("each")).alias("common_words"))
    with_common = write_checkpoint(with_common)
    lightest = with_common.groupBy("digits", "common_words").agg(F.min("weight").alias("lightest"))
    classes = write_checkpoint(described.join(lightest, "digits").select(
        "description", "digits", "common_words", similarity("common_words", F.col("lightest")).alias("similarity")
    ).where("similarity > 0"))
    best = sharing.select("description", "similarity").union(classes.select("description", "similarity")).groupBy("description").agg(
        F.max("similarity").alias("best")
    )
    best = write_checkpoint(best)
    is_best = F.col("similarity") >= F.col("best") - TIE
    # every word weighs at least 1, so a name heavier than this is less similar by more than a tie
    heaviest = described.agg(F.max(_weight(F.col("description_words")))).scalar()
    light = with_common.join(lightest, ["digits", "common_words"]).withColumn("heaviest", heaviest).where(
        F.col("weight") - F.col("lightest") <= 2 * TIE * (F.col("heaviest") + F.col("weight")) * (F.col("heaviest") + F.col("lightest"))
    )
    of_classes = classes.join(best, "description").where(is_best).join(light, ["digits", "common_words"]).select("description", "name").distinct()
    return sharing.union(compared(of_classes)).distinct().join(best, "description").where(is_best).drop("best")


def match_unmapped_codes(current: DataFrame, names: DataFrame) -> DataFrame:
    """For each priced code without product, the products whose names are most like its description.

    Codes without a match keep one row with null product and similarity.
    """
    unmapped = write_checkpoint(current.where("product_rxcui IS NULL").select("ndc", "nadac_description").distinct())
    matches = most_similar_names(unmapped.select(F.col("nadac_description").alias("description")), names)
    return unmapped.join(matches, F.col("nadac_description") == F.col("description"), "left").select(
        "ndc", "nadac_description", "product_rxcui", "similarity"
    )
