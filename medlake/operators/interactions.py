"""Ingredients that drug labels name in their interaction text.

A vocabulary has many thousand names and a label's text may be long, so names are
not searched one by one.  Each name is looked up by the rarest of its words, over
all texts; only texts with that word are then searched for the whole name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits make words; a name must not touch any of them.
WORD = r"[\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def named_in_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Which texts name which concepts, as distinct ``text_id``, ``concept_id``.

    ``texts`` has ``text_id`` (unique) and ``text``; ``names`` has ``concept_id`` and
    ``name``.  Case does not matter.  A name counts where no letter or digit comes
    directly before or after it; hyphens and other signs may.  Null and blank names
    and null texts match nothing.
    """
    texts = texts.where(F.length("text") > 0).select("text_id", F.lower("text").alias("text"))
    names = names.select("concept_id", F.lower("name").alias("name")).where(F.trim("name") != "").distinct()
    # "" stands for the words of a name that has only signs, and is in every text
    in_texts = texts.select("text_id", F.explode(F.array_union(_words(F.col("text")), F.array(F.lit("")))).alias("word"))
    in_names = names.select("concept_id", "name", F.explode_outer(_words(F.col("name"))).alias("word")).fillna("", "word")
    frequency = in_texts.join(in_names.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("n"))
    rarest = in_names.join(frequency, "word", "left").groupBy("concept_id", "name").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).alias("rarest")
    ).where("rarest.n > 0").select("concept_id", "name", "rarest.word")
    candidates = in_texts.join(rarest, "word").groupBy("text_id").agg(F.collect_list(F.struct("concept_id", "name")).alias("names"))
    quoted = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(F.col("candidate.name"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    # contains() spares most texts the pattern
    searched = texts.join(candidates, "text_id").select(
        "text_id", "text", F.explode(F.expr("filter(names, n -> contains(text, n.name))")).alias("candidate")
    )
    return searched.where(F.regexp_like("text", quoted)).select("text_id", "candidate.concept_id").distinct()


def drug_interactions(labels: DataFrame, ingredients: DataFrame, names: DataFrame) -> DataFrame:
    """Directed pairs of ingredients: labels of the first name the second in their interaction text.

    ``labels`` has one row per label set: ``set_id``, ``interaction_text`` and its
    ``ndcs`` as 11 digits; ``ingredients`` has ``ndc`` and ``ingredient_rxcui``;
    ``names`` has ``concept_id`` and ``name``.  ``label_count`` counts the sets.
    """
    own = labels.select("set_id", F.explode("ndcs").alias("ndc")).join(ingredients, "ndc").select("set_id", "ingredient_rxcui").distinct()
    texts = labels.join(own.select("set_id").distinct(), "set_id", "left_semi")
    named = named_in_texts(texts.select(F.col("set_id").alias("text_id"), F.col("interaction_text").alias("text")), names)
    pairs = own.join(named.select(F.col("text_id").alias("set_id"), F.col("concept_id").alias("interacting_rxcui")), "set_id")
    return pairs.where("ingredient_rxcui <> interacting_rxcui").groupBy("ingredient_rxcui", "interacting_rxcui").agg(
        F.count("*").alias("label_count")
    )
