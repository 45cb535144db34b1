"""Terminology graph: concepts, typed edges and the product hierarchy.

Atoms name concepts (rxcui) in a vocabulary (sab) with a term type (tty).
An edge ``A -r-> B`` is a relation row with ``rxcui2 = A``, ``rxcui1 = B`` and
``rela = r``.  The hierarchy is walked with fixed-depth equi-joins: every step
is a hash join on concept ids, which Spark plans as a broadcast for small
term-type slices and a shuffle join otherwise (adaptive execution decides at
run time from the real sizes).  No graph library or loop is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlake.functions.flags import active_flag, prescribable_flag
from medlake.functions.ndc import ndc_to_11

PRODUCT_TTYS = ("SCD", "SBD", "GPCK", "BPCK")
CLINICAL_TTYS = ("SCD", "GPCK")
BRAND_TTYS = ("SBD", "BPCK")

# Vocabularies whose attributes carry package codes.
NDC_VOCABULARIES = ("ATC", "CVX", "DRUGBANK", "MSH", "MTHCMSFRF", "MTHSPL", "RXNORM", "USP", "VANDF")

# Concept lists by kind, with the term types each holds.
CONCEPT_KINDS = {
    "clinical_products": ("SCD", "GPCK"),
    "ingredients": ("IN", "MIN"),
    "precise_ingredients": ("PIN",),
    "dose_forms": ("DF",),
    "dose_form_groups": ("DFG",),
    "ingredient_dose_forms": ("SCDF", "SBDF"),
    "products": ("SCD", "SBD", "GPCK", "BPCK"),
    "prescribable_names": ("PSN",),
}


def concepts(atoms: DataFrame, *ttys: str) -> DataFrame:
    """Terminology concept atoms (sab RXNORM) of the given term types, with flags."""
    return atoms.where((F.col("sab") == "RXNORM") & F.col("tty").isin(*ttys)).select(
        "rxcui",
        "rxaui",
        F.col("str").alias("name"),
        "tty",
        active_flag("suppress").alias("active"),
        prescribable_flag("cvf").alias("prescribable"),
    )


def concept_ids(atoms: DataFrame, *ttys: str) -> DataFrame:
    """Concept ids of the given term types (repeats possible: use in semi joins, or de-duplicate)."""
    return atoms.where((F.col("sab") == "RXNORM") & F.col("tty").isin(*ttys)).select("rxcui")


def edges(rels: DataFrame, rela: str) -> DataFrame:
    """Distinct (a, b) for terminology edges ``a -rela-> b``."""
    return (
        rels.where((F.col("sab") == "RXNORM") & (F.col("rela") == rela))
        .select(F.col("rxcui2").alias("a"), F.col("rxcui1").alias("b"))
        .distinct()
    )


def concept_types(atoms: DataFrame) -> DataFrame:
    """(rxcui, tty) of every terminology atom.  Every typed edge joins this same
    table, so within one plan its broadcast (or shuffle) is built once and reused."""
    return atoms.where(F.col("sab") == "RXNORM").select("rxcui", "tty")


def typed_edges(rels: DataFrame, atoms: DataFrame, rela: str, a_ttys, b_ttys) -> DataFrame:
    """Distinct edges ``a -rela-> b`` whose ends are concepts of the given term types."""
    out = rels.where((F.col("sab") == "RXNORM") & (F.col("rela") == rela)).select(
        F.col("rxcui2").alias("a"), F.col("rxcui1").alias("b")
    )
    if a_ttys:
        ta = concept_types(atoms).alias("ta")
        out = out.join(ta, out["a"] == F.col("ta.rxcui")).where(F.col("ta.tty").isin(*a_ttys)).select(out["a"], out["b"])
    if b_ttys:
        tb = concept_types(atoms).alias("tb")
        out = out.join(tb, out["b"] == F.col("tb.rxcui")).where(F.col("tb.tty").isin(*b_ttys)).select(out["a"], out["b"])
    return out.distinct()


def lowest_by_number(col: str) -> Column:
    """Aggregate: the id with the lowest numeric value (text order breaks ties)."""
    return F.min(F.struct(F.col(col).try_cast("decimal(38,0)").alias("n"), F.col(col).alias("v")))["v"]


def concepts_by_type(atoms: DataFrame) -> DataFrame:
    """Concept lists by kind (clinical products, ingredients, forms, names)."""
    kinds = F.array(
        *[
            F.when(F.col("tty").isin(*ttys), F.lit(kind))
            for kind, ttys in CONCEPT_KINDS.items()
        ]
    )
    all_ttys = sorted({t for ttys in CONCEPT_KINDS.values() for t in ttys})
    base = concepts(atoms, *all_ttys)
    return base.select(F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind"), "*").select(
        "kind", "rxaui", "rxcui", "name", "tty", "active", "prescribable"
    )


def brand_products(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Branded drugs and packs with the clinical product each is a trade name of."""
    brands = concepts(atoms, *BRAND_TTYS)
    trade = typed_edges(rels, atoms, "tradename_of", None, CLINICAL_TTYS)
    joined = brands.join(trade, brands.rxcui == trade.a, "left")
    return joined.select(
        F.col("b").alias("clinical_product_rxcui"), "rxcui", "name", "tty", "active", "prescribable"
    )


def all_products(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """All four product types with their clinical product (generics map to themselves)."""
    generics = concepts(atoms, *CLINICAL_TTYS).select(
        F.col("rxcui").alias("clinical_product_rxcui"), "rxcui", "name", "tty", "active", "prescribable"
    )
    return generics.unionByName(brand_products(atoms, rels))


def product_component_links(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Packs linked to the drugs they contain; other products linked to themselves."""

    def side(name: str, product_ttys, pack_tty: str, member_ttys) -> DataFrame:
        products = concept_ids(atoms, *product_ttys).distinct()
        contains = typed_edges(rels, atoms, "contains", (pack_tty,), member_ttys)
        linked = products.join(contains, products.rxcui == contains.a, "left")
        return linked.select(
            F.lit(name).alias("side"),
            F.col("rxcui").alias("product_rxcui"),
            F.coalesce("b", "rxcui").alias("component_rxcui"),
        )

    clinical = side("clinical", CLINICAL_TTYS, "GPCK", ("SCD",))
    brand = side("brand", BRAND_TTYS, "BPCK", ("SBD", "SCD"))
    return clinical.unionByName(brand).distinct()


def clinical_components(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Each clinical drug with its one ingredient, dose form and ingredient form."""
    scd = concepts(atoms, "SCD")
    multi = (
        typed_edges(rels, atoms, "has_ingredients", ("SCD",), ("MIN",))
        .groupBy("a")
        .agg(lowest_by_number("b").alias("multi_ingredient"))
    )
    scdc = typed_edges(rels, atoms, "consists_of", ("SCD",), ("SCDC",))
    single = typed_edges(rels, atoms, "has_ingredient", ("SCDC",), ("IN",))
    via_component = (
        scdc.alias("s")
        .join(single.alias("i"), F.col("s.b") == F.col("i.a"))
        .groupBy(F.col("s.a").alias("a"))
        .agg(lowest_by_number("i.b").alias("single_ingredient"))
    )
    dose_form = (
        typed_edges(rels, atoms, "has_dose_form", ("SCD",), ("DF",))
        .groupBy("a")
        .agg(lowest_by_number("b").alias("dose_form_rxcui"))
    )
    ingredient_form = (
        typed_edges(rels, atoms, "isa", ("SCD",), ("SCDF", "SBDF"))
        .groupBy("a")
        .agg(lowest_by_number("b").alias("ingredient_dose_form_rxcui"))
    )
    out = (
        scd.join(ingredient_form.withColumnRenamed("a", "rxcui"), "rxcui")
        .join(multi.withColumnRenamed("a", "rxcui"), "rxcui", "left")
        .join(via_component.withColumnRenamed("a", "rxcui"), "rxcui", "left")
        .join(dose_form.withColumnRenamed("a", "rxcui"), "rxcui", "left")
    )
    return out.select(
        F.coalesce("multi_ingredient", "single_ingredient").alias("ingredient_rxcui"),
        "dose_form_rxcui",
        "ingredient_dose_form_rxcui",
        "rxcui",
        "name",
        "tty",
        "active",
        "prescribable",
    )


def brand_components(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Branded drug components with their clinical component and brand name."""
    members = typed_edges(rels, atoms, "contains", ("BPCK",), ("SBD", "SCD")).select(F.col("b").alias("rxcui"))
    component_ids = concept_ids(atoms, "SBD").unionByName(members)
    component_atoms = concepts(atoms, "SBD", "SCD").join(component_ids, "rxcui", "left_semi")
    trade = typed_edges(rels, atoms, "tradename_of", ("SBD",), ("SCD",))
    brand = typed_edges(rels, atoms, "has_ingredient", ("SBD",), ("BN",))
    out = (
        component_atoms.join(trade.withColumnRenamed("a", "rxcui").withColumnRenamed("b", "trade_scd"), "rxcui", "left")
        .join(brand.withColumnRenamed("a", "rxcui").withColumnRenamed("b", "bn"), "rxcui", "left")
    )
    is_scd = F.col("tty") == "SCD"
    return out.select(
        F.when(is_scd, F.col("rxcui")).otherwise(F.col("trade_scd")).alias("clinical_product_component_rxcui"),
        F.when(is_scd, F.lit(None).cast("string")).otherwise(F.col("bn")).alias("brand_rxcui"),
        "rxcui",
        "name",
        "tty",
        "active",
        "prescribable",
    ).distinct()


def brands(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Brand names in use, each with its ingredient (multiple-ingredient concept preferred)."""
    used = typed_edges(rels, atoms, "has_ingredient", ("SBD",), ("BN",)).select(F.col("b").alias("rxcui")).distinct()
    bn = concepts(atoms, "BN").join(used, "rxcui", "left_semi")
    to_sbd = typed_edges(rels, atoms, "ingredient_of", ("BN",), ("SBD",))
    to_scd = typed_edges(rels, atoms, "tradename_of", ("SBD",), ("SCD",))
    to_min = typed_edges(rels, atoms, "has_ingredients", ("SCD",), ("MIN",))
    via_min = (
        to_sbd.alias("x")
        .join(to_scd.alias("y"), F.col("x.b") == F.col("y.a"))
        .join(to_min.alias("z"), F.col("y.b") == F.col("z.a"))
        .groupBy(F.col("x.a").alias("rxcui"))
        .agg(lowest_by_number("z.b").alias("min_rxcui"))
    )
    via_in = (
        typed_edges(rels, atoms, "tradename_of", ("BN",), ("IN",))
        .groupBy(F.col("a").alias("rxcui"))
        .agg(lowest_by_number("b").alias("in_rxcui"))
    )
    out = bn.join(via_min, "rxcui", "left").join(via_in, "rxcui", "left")
    return out.select(
        F.coalesce("min_rxcui", "in_rxcui").alias("ingredient_rxcui"), "rxcui", "name", "tty", "active", "prescribable"
    )


def ingredient_components(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Multiple-ingredient concepts split into their parts; other ingredients map to themselves."""
    ingredients = concept_ids(atoms, "IN", "MIN").distinct()
    parts = typed_edges(rels, atoms, "has_part", ("MIN",), ("IN",))
    links = (
        ingredients.join(parts, ingredients.rxcui == parts.a, "left")
        .select(F.col("rxcui").alias("ingredient_rxcui"), F.coalesce("b", "rxcui").alias("ingredient_component_rxcui"))
        .distinct()
    )
    component_atoms = concepts(atoms, "IN", "MIN").select(
        F.col("rxcui").alias("ingredient_component_rxcui"), "name", "tty", "active", "prescribable"
    )
    return links.join(component_atoms, "ingredient_component_rxcui").select(
        "ingredient_rxcui", "ingredient_component_rxcui", "name", "tty", "active", "prescribable"
    )


STRENGTH_ATTRIBUTES = {
    "numerator_value": "RXN_BOSS_STRENGTH_NUM_VALUE",
    "numerator_unit": "RXN_BOSS_STRENGTH_NUM_UNIT",
    "denominator_value": "RXN_BOSS_STRENGTH_DENOM_VALUE",
    "denominator_unit": "RXN_BOSS_STRENGTH_DENOM_UNIT",
    "text": "RXN_STRENGTH",
}


def ingredient_strengths(atoms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Numerator, denominator and text strength of each ingredient-strength concept.

    The attribute rows are pivoted by conditional aggregation (one pass, a
    repeated attribute keeps its greatest value).
    """
    wanted = attrs.where(F.col("atn").isin(*STRENGTH_ATTRIBUTES.values()))
    pivoted = wanted.groupBy("rxcui").agg(
        *[F.max(F.when(F.col("atn") == atn, F.col("atv"))).alias(name) for name, atn in STRENGTH_ATTRIBUTES.items()]
    )
    scdc = concepts(atoms, "SCDC")
    return scdc.join(pivoted, "rxcui", "left").select(
        "rxcui", "name", *STRENGTH_ATTRIBUTES.keys(), "active", "prescribable"
    )


def ingredient_strength_links(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Ingredient strengths linked to their clinical drug and ingredient component."""
    constitutes = typed_edges(rels, atoms, "constitutes", ("SCDC",), ("SCD",))
    has_in = typed_edges(rels, atoms, "has_ingredient", ("SCDC",), ("IN",))
    return (
        constitutes.alias("c")
        .join(has_in.alias("i"), "a")
        .select(
            F.col("c.b").alias("clinical_product_component_rxcui"),
            F.col("i.b").alias("ingredient_component_rxcui"),
            F.col("a").alias("ingredient_strength_rxcui"),
        )
        .distinct()
    )


def precise_ingredient_links(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Ingredient strengths linked to their precise (salt) ingredients."""
    pins = typed_edges(rels, atoms, "precise_ingredient_of", ("PIN",), ("SCDC",))
    return pins.select(
        F.col("b").alias("ingredient_strength_rxcui"), F.col("a").alias("precise_ingredient_rxcui")
    ).distinct()


def dose_form_group_links(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Dose forms linked to their dose form groups."""
    isa = typed_edges(rels, atoms, "isa", ("DF",), ("DFG",))
    return isa.select(F.col("a").alias("dose_form_rxcui"), F.col("b").alias("dose_form_group_rxcui")).distinct()


def ndc_attributes(attrs: DataFrame) -> DataFrame:
    """Package-code attributes of the nine vocabularies that carry them, normalized."""
    rows = attrs.where((F.col("atn") == "NDC") & F.col("sab").isin(*NDC_VOCABULARIES))
    return rows.select(
        "rxcui",
        "rxaui",
        "sab",
        F.col("atv").alias("ndc"),
        ndc_to_11("atv").alias("ndc11"),
        active_flag("suppress").alias("active"),
        prescribable_flag("cvf").alias("prescribable"),
    )


def concept_ndcs(atoms: DataFrame, rels: DataFrame, attrs: DataFrame) -> DataFrame:
    """Terminology package codes on product atoms, brands resolved to their generic."""
    codes = attrs.where((F.col("atn") == "NDC") & (F.col("sab") == "RXNORM")).select(
        "rxaui",
        F.col("atv").alias("ndc"),
        active_flag("suppress").alias("active"),
        prescribable_flag("cvf").alias("prescribable"),
    )
    products = concepts(atoms, *PRODUCT_TTYS).select("rxaui", "rxcui", "tty")
    trade = edges(rels, "tradename_of")
    on_products = codes.join(products, "rxaui")
    is_brand = F.col("tty").isin(*BRAND_TTYS)
    joined = on_products.join(trade, (on_products.rxcui == trade.a) & is_brand, "left")
    return joined.select(
        "ndc",
        F.when(is_brand, F.col("b")).otherwise(F.col("rxcui")).alias("clinical_product_rxcui"),
        F.when(is_brand, F.col("rxcui")).alias("brand_product_rxcui"),
        "active",
        "prescribable",
    )


def product_names(atoms: DataFrame) -> DataFrame:
    """Name and term type of each product concept (one atom per concept, lowest name if several)."""
    return (
        concepts(atoms, *PRODUCT_TTYS)
        .groupBy("rxcui")
        .agg(F.min(F.struct("name", "tty")).alias("p"))
        .select("rxcui", F.col("p.name").alias("name"), F.col("p.tty").alias("tty"))
    )


def ndcs_to_products(atoms: DataFrame, rels: DataFrame, attrs: DataFrame) -> DataFrame:
    """Each terminology package code with its product and clinical product."""
    cn = concept_ndcs(atoms, rels, attrs).withColumn(
        "product_rxcui", F.coalesce("brand_product_rxcui", "clinical_product_rxcui")
    )
    names = product_names(atoms)
    p = names.select(
        F.col("rxcui").alias("product_rxcui"), F.col("name").alias("product_name"), F.col("tty").alias("product_tty")
    )
    c = names.select(
        F.col("rxcui").alias("clinical_product_rxcui"),
        F.col("name").alias("clinical_product_name"),
        F.col("tty").alias("clinical_product_tty"),
    )
    return (
        cn.join(p, "product_rxcui", "left")
        .join(c, "clinical_product_rxcui", "left")
        .select(
            "ndc",
            "product_rxcui",
            "product_name",
            "product_tty",
            "clinical_product_rxcui",
            "clinical_product_name",
            "clinical_product_tty",
            "active",
            "prescribable",
        )
        .distinct()
    )


def all_ndcs_to_rxcuis(atoms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Normalized package codes of the nine vocabularies whose concept is a product."""
    products = concept_ids(atoms, *PRODUCT_TTYS)
    return (
        ndc_attributes(attrs)
        .where(F.col("ndc11").isNotNull())
        .join(products, "rxcui", "left_semi")
        .select("ndc11", "rxcui")
        .distinct()
    )


def hcpcs_products(atoms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Injectable products with their J procedure codes."""
    codes = attrs.where((F.col("atn") == "DHJC") & F.col("atv").startswith("J")).select(
        "rxcui", F.col("atv").alias("hcpcs_code")
    )
    products = atoms.where(F.col("tty").isin(*PRODUCT_TTYS)).select("rxcui", "tty", F.col("str").alias("drug_name"))
    return codes.join(products, "rxcui").select("rxcui", "hcpcs_code", "tty", "drug_name").distinct()


def _named(atoms: DataFrame, ttys, prefix: str) -> DataFrame:
    """Concept id, name and term type of the given term types, columns prefixed.

    Built from one per-(concept, term type) name table shared by every call,
    so a plan that names several kinds shuffles the atoms once.
    """
    names = (
        atoms.where(F.col("sab") == "RXNORM")
        .groupBy("rxcui", "tty")
        .agg(F.min("str").alias("name"))
    )
    return names.where(F.col("tty").isin(*ttys)).select(
        F.col("rxcui").alias(f"{prefix}_rxcui"),
        F.col("name").alias(f"{prefix}_name"),
        F.col("tty").alias(f"{prefix}_tty"),
    )


def product_components(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Clinical products (SCD, GPCK) with their components, dose forms and ingredients.

    The first levels of the hierarchy: one row per (product, component), with
    the component's dose form, ingredient and ingredient form (null where the
    component is not a clinical drug with an ingredient form).
    """
    products = concepts(atoms, *CLINICAL_TTYS).select(
        F.col("rxcui").alias("clinical_product_rxcui"),
        F.col("name").alias("clinical_product_name"),
        F.col("tty").alias("clinical_product_tty"),
        "active",
        "prescribable",
    )
    links = product_component_links(atoms, rels).where(F.col("side") == "clinical").select(
        F.col("product_rxcui").alias("clinical_product_rxcui"),
        F.col("component_rxcui").alias("clinical_product_component_rxcui"),
    )
    components = clinical_components(atoms, rels).select(
        F.col("rxcui").alias("clinical_product_component_rxcui"),
        "dose_form_rxcui",
        "ingredient_rxcui",
        "ingredient_dose_form_rxcui",
    )
    return products.join(links, "clinical_product_rxcui", "left").join(
        components, "clinical_product_component_rxcui", "left"
    )


def product_ingredient_ids(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Distinct clinical products and their single ingredients: the hierarchy's ids without names, forms and strengths."""
    links = product_component_links(atoms, rels).where(F.col("side") == "clinical").select(
        F.col("product_rxcui").alias("clinical_product_rxcui"), F.col("component_rxcui").alias("rxcui")
    )
    products = concept_ids(atoms, *CLINICAL_TTYS).select(F.col("rxcui").alias("clinical_product_rxcui")).distinct()
    components = clinical_components(atoms, rels).select("rxcui", "ingredient_rxcui")
    singles = ingredient_components(atoms, rels).select("ingredient_rxcui", "ingredient_component_rxcui")
    return (
        links.join(products, "clinical_product_rxcui", "left_semi").join(components, "rxcui").join(singles, "ingredient_rxcui")
        .where(F.col("ingredient_component_rxcui").isNotNull())
        .select("clinical_product_rxcui", "ingredient_component_rxcui").distinct()
    )


def ndc_ingredients(atoms: DataFrame, rels: DataFrame, attrs: DataFrame) -> DataFrame:
    """Distinct ``ndc`` and ``ingredient_rxcui``: the single ingredients of each package code's clinical products."""
    packages = concept_ndcs(atoms, rels, attrs).select("ndc", "clinical_product_rxcui").distinct()
    return packages.join(product_ingredient_ids(atoms, rels), "clinical_product_rxcui").select(
        "ndc", F.col("ingredient_component_rxcui").alias("ingredient_rxcui")
    ).distinct()


def products_to_ingredients(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Clinical products down to single ingredients, by id: the upper levels of the hierarchy."""
    singles = ingredient_components(atoms, rels).select("ingredient_rxcui", "ingredient_component_rxcui")
    return product_components(atoms, rels).join(singles, "ingredient_rxcui", "left")


def products_to_precise_ingredients(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Clinical products down to ingredient strengths and precise ingredients, by id: all levels of the hierarchy."""
    return (
        products_to_ingredients(atoms, rels)
        .join(ingredient_strength_links(atoms, rels), ["clinical_product_component_rxcui", "ingredient_component_rxcui"], "left")
        .join(precise_ingredient_links(atoms, rels), "ingredient_strength_rxcui", "left")
    )


def with_ingredient_names(levels: DataFrame, atoms: DataFrame) -> DataFrame:
    """Add the names of dose forms, ingredients and single ingredients to levels of the hierarchy."""
    return (
        levels.join(_named(atoms, ("DF",), "dose_form").drop("dose_form_tty"), "dose_form_rxcui", "left")
        .join(_named(atoms, ("IN", "MIN"), "ingredient").drop("ingredient_tty"), "ingredient_rxcui", "left")
        .join(
            _named(atoms, ("IN", "MIN"), "ingredient_component").drop("ingredient_component_tty"),
            "ingredient_component_rxcui",
            "left",
        )
    )


def product_hierarchy(atoms: DataFrame, rels: DataFrame, attrs: DataFrame) -> DataFrame:
    """Clinical products down to components, forms, ingredients, strengths and precise ingredients."""
    strengths = ingredient_strengths(atoms, attrs).select(
        F.col("rxcui").alias("ingredient_strength_rxcui"),
        F.col("name").alias("ingredient_strength_name"),
        F.col("numerator_value").alias("strength_numerator_value"),
        F.col("numerator_unit").alias("strength_numerator_unit"),
        F.col("denominator_value").alias("strength_denominator_value"),
        F.col("denominator_unit").alias("strength_denominator_unit"),
        F.col("text").alias("strength_text"),
    )
    out = with_ingredient_names(products_to_precise_ingredients(atoms, rels), atoms).join(
        strengths, "ingredient_strength_rxcui", "left"
    ).join(_named(atoms, ("PIN",), "precise_ingredient").drop("precise_ingredient_tty"), "precise_ingredient_rxcui", "left")
    return out.select(
        "clinical_product_rxcui",
        "clinical_product_name",
        "clinical_product_tty",
        "clinical_product_component_rxcui",
        "dose_form_rxcui",
        "dose_form_name",
        "ingredient_rxcui",
        "ingredient_name",
        "ingredient_component_rxcui",
        "ingredient_component_name",
        "ingredient_strength_rxcui",
        "ingredient_strength_name",
        "strength_numerator_value",
        "strength_numerator_unit",
        "strength_denominator_value",
        "strength_denominator_unit",
        "strength_text",
        "precise_ingredient_rxcui",
        "precise_ingredient_name",
        "active",
        "prescribable",
    )


def _joined(values: Column) -> Column:
    """Join the non-null values of an ordered array with ' | '; null when none."""
    present = F.filter(values, lambda v: v.isNotNull())
    return F.when(F.size(present) > 0, F.array_join(present, " | "))


def product_ingredients(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """One row per clinical product with its components, forms and ingredients as joined text."""
    top = (
        product_components(atoms, rels)
        .join(_named(atoms, ("SCD", "GPCK"), "clinical_product_component"), "clinical_product_component_rxcui", "left")
        .join(_named(atoms, ("DF",), "dose_form"), "dose_form_rxcui", "left")
        .join(_named(atoms, ("IN", "MIN"), "ingredient"), "ingredient_rxcui", "left")
        .join(_named(atoms, ("SCDF", "SBDF"), "ingredient_dose_form"), "ingredient_dose_form_rxcui", "left")
    )
    parts = ["clinical_product_component", "dose_form", "ingredient", "ingredient_dose_form"]
    fields = [f"{p}_{s}" for p in parts for s in ("rxcui", "name", "tty")]
    ordered = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("clinical_product_component_rxcui").try_cast("decimal(38,0)").alias("order_key"),
                F.col("clinical_product_component_rxcui").alias("order_text"),
                *[F.col(f) for f in fields],
            )
        )
    )
    grouped = top.groupBy(
        "clinical_product_rxcui", "clinical_product_name", "clinical_product_tty", "active", "prescribable"
    ).agg(ordered.alias("rows"))
    return grouped.select(
        "clinical_product_rxcui",
        "clinical_product_name",
        "clinical_product_tty",
        *[_joined(F.col("rows")[f]).alias(f) for f in fields],
        "active",
        "prescribable",
    )


def clinical_products_to_ndcs(atoms: DataFrame, rels: DataFrame, attrs: DataFrame) -> DataFrame:
    """Clinical product hierarchy rows with every package code of the product and its brand id."""
    top = product_components(atoms, rels).select(
        "clinical_product_rxcui", "clinical_product_component_rxcui", "dose_form_rxcui", "ingredient_rxcui"
    )
    codes = (
        ndcs_to_products(atoms, rels, attrs)
        .select(
            "clinical_product_rxcui",
            F.when(F.col("product_rxcui") != F.col("clinical_product_rxcui"), F.col("product_rxcui")).alias(
                "brand_product_rxcui"
            ),
            "ndc",
        )
        .where(F.col("clinical_product_rxcui").isNotNull())
        .distinct()
    )
    return top.join(codes, "clinical_product_rxcui", "left").select(
        "clinical_product_rxcui",
        "clinical_product_component_rxcui",
        "dose_form_rxcui",
        "ingredient_rxcui",
        "brand_product_rxcui",
        "ndc",
    )


# Label-atom edges and the role each gives the substance.
LABEL_ROLES = {
    "has_active_ingredient": "active_ingredient",
    "has_active_moiety": "active_moiety",
    "has_inactive_ingredient": "inactive_ingredient",
}


def label_substances(atoms: DataFrame, rels: DataFrame) -> DataFrame:
    """Label products with their active ingredients, active moieties or inactive ingredients."""
    spl = atoms.where(F.col("sab") == "MTHSPL")
    dp = spl.where(F.col("tty") == "DP").select(
        F.col("rxaui").alias("dp_rxaui"),
        F.col("code").alias("ndc"),
        F.col("rxcui").alias("product_rxcui"),
        F.col("str").alias("product_name"),
        F.col("tty").alias("product_tty"),
        active_flag("suppress").alias("active"),
        prescribable_flag("cvf").alias("prescribable"),
    )
    su = spl.where(F.col("tty") == "SU").select(
        F.col("rxaui").alias("su_rxaui"),
        F.col("code").alias("substance_unii"),
        F.col("rxcui").alias("substance_rxcui"),
        F.col("str").alias("substance_name"),
        F.col("tty").alias("substance_tty"),
    )
    role = F.lit(None).cast("string")
    for rela, name in reversed(list(LABEL_ROLES.items())):
        role = F.when(F.col("rela") == rela, F.lit(name)).otherwise(role)
    links = (
        rels.where(F.col("rela").isin(*LABEL_ROLES))
        .select(F.col("rxaui2").alias("dp_rxaui"), F.col("rxaui1").alias("su_rxaui"), role.alias("role"))
        .distinct()
    )
    ndc9 = F.concat(
        F.lpad(F.split_part("ndc", F.lit("-"), F.lit(1)), 5, "0"),
        F.lpad(F.split_part("ndc", F.lit("-"), F.lit(2)), 4, "0"),
    )
    return (
        links.join(dp, "dp_rxaui")
        .join(su, "su_rxaui")
        .select(
            "role",
            ndc9.alias("ndc9"),
            "ndc",
            "product_rxcui",
            "product_name",
            "product_tty",
            "substance_unii",
            "substance_rxcui",
            "substance_name",
            "substance_tty",
            "active",
            "prescribable",
        )
        .distinct()
    )


def atc_hierarchy(atoms: DataFrame, attrs: DataFrame) -> DataFrame:
    """Five-level classification of each level-5 class atom, climbing by code prefix."""
    levels = attrs.where(F.col("atn") == "ATC_LEVEL").select("code", F.col("atv").alias("level")).distinct()
    classes = (
        atoms.where((F.col("sab") == "ATC") & ~F.col("tty").startswith("RXN"))
        .select("code", "str", "rxcui", "tty")
        .join(levels, "code")
    )

    def level(n: int) -> DataFrame:
        return (
            classes.where(F.col("level") == str(n))
            .select(F.col("code").alias(f"atc_{n}_code"), F.col("str").alias(f"atc_{n}_name"))
            .distinct()
        )

    five = (
        classes.where(F.col("level") == "5")
        .select(
            F.col("code").alias("atc_5_code"),
            F.col("str").alias("atc_5_name"),
            F.col("rxcui").alias("ingredient_rxcui"),
            F.col("str").alias("ingredient_name"),
            F.col("tty").alias("ingredient_tty"),
        )
        .distinct()
    )
    out = (
        five.join(level(4), F.substring("atc_5_code", 1, 5) == F.col("atc_4_code"), "left")
        .join(level(3), F.substring("atc_4_code", 1, 4) == F.col("atc_3_code"), "left")
        .join(level(2), F.substring("atc_3_code", 1, 3) == F.col("atc_2_code"), "left")
        .join(level(1), F.substring("atc_2_code", 1, 1) == F.col("atc_1_code"), "left")
    )
    return out.select(
        "atc_1_code",
        "atc_1_name",
        "atc_2_code",
        "atc_2_name",
        "atc_3_code",
        "atc_3_name",
        "atc_4_code",
        "atc_4_name",
        "atc_5_code",
        "atc_5_name",
        "ingredient_rxcui",
        "ingredient_name",
        "ingredient_tty",
    ).distinct()


def _current_display_terms(rxterms: DataFrame) -> DataFrame:
    return rxterms.where(F.col("suppress_for").isNull() & F.col("is_retired").isNull())


def display_names(rxterms: DataFrame) -> DataFrame:
    """Distinct display names and their synonyms of current display terms."""
    return _current_display_terms(rxterms).select(
        F.col("display_name").alias("name"), F.col("display_name_synonym").alias("synonyms")
    ).distinct()


def display_strengths(rxterms: DataFrame) -> DataFrame:
    """Distinct (concept, display name, strength and dose form) of current display terms."""
    return _current_display_terms(rxterms).select(
        "rxcui",
        F.col("display_name").alias("name"),
        F.concat(F.col("strength"), F.lit(" "), F.col("new_dose_form")).alias("strength"),
    ).distinct()
