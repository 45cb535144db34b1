"""Drug classes, disease links and enrichment work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.operators.terminology import PRODUCT_TTYS

# Class sources served by the class service, as named in its responses.
CLASS_SOURCES = ("ATCPROD", "CDC", "RXNORM", "VA")

# Term types whose concepts are sent to the class service.
CLASS_LOOKUP_TTYS = (
    "SCD", "SBD", "GPCK", "BPCK", "IN", "PIN", "MIN", "BN", "SCDC", "SCDF", "SCDFP", "SCDG", "SCDGP",
    "SBDC", "SBDF", "SBDFP", "SBDG",
)


def ingredient_crosswalk(classes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Ingredients linked to disease codes through their MeSH disease classes."""
    ingredients = classes.where(F.col("tty").isin("IN", "MIN", "PIN"))
    current = bridge.where(F.col("obsolete").eqNullSafe(F.lit(False)))
    joined = ingredients.join(current, ingredients.class_id == current.mesh_code)
    return joined.select(
        F.col("rxcui").alias("ingredient_rxcui"),
        ingredients["name"].alias("ingredient_name"),
        F.col("tty").alias("ingredient_tty"),
        "rela",
        "class_id",
        "class_name",
        "class_type",
        "rela_source",
        F.lit("MSH").alias("from_source"),
        F.col("mesh_code").alias("from_code"),
        F.col("root_source").alias("to_source"),
        F.col("ui").alias("to_code"),
        current["name"].alias("to_name"),
    ).distinct()


def products_to_diseases(hierarchy: DataFrame, components: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Clinical products with the diseases their ingredients treat, by three routes.

    ``hierarchy`` links products to single and precise ingredients, ``components`` to
    the ingredient of each of their components; ids are enough.
    """
    disease = crosswalk.select(
        F.col("ingredient_rxcui").alias("via_ingredient_rxcui"),
        F.col("ingredient_name").alias("via_ingredient_name"),
        F.col("ingredient_tty").alias("via_ingredient_tty"),
        "rela",
        "rela_source",
        "class_id",
        "class_name",
        "class_type",
        F.col("to_code").alias("disease_id"),
        F.col("to_source").alias("disease_source"),
        F.col("to_name").alias("disease_name"),
    )
    product_cols = ["clinical_product_rxcui", "clinical_product_name", "clinical_product_tty"]
    # Ingredient components (IN) and precise ingredients (PIN) come from one
    # pass over the hierarchy; a multiple ingredient (MIN) counts where it is the
    # product's only one.
    from_hierarchy = hierarchy.select(
        *product_cols,
        F.explode(
            F.array(
                F.struct(F.col("ingredient_component_rxcui").alias("via_ingredient_rxcui"), F.lit("IN").alias("tty")),
                F.struct(F.col("precise_ingredient_rxcui").alias("via_ingredient_rxcui"), F.lit("PIN").alias("tty")),
            )
        ).alias("k"),
    ).select(*product_cols, "k.via_ingredient_rxcui", "k.tty")
    whole = components.groupBy(*product_cols, "active", "prescribable").agg(
        F.count("ingredient_rxcui").alias("n"), F.max("ingredient_rxcui").alias("via_ingredient_rxcui")
    ).where("n = 1").select(*product_cols, "via_ingredient_rxcui", F.lit("MIN").alias("tty"))
    keyed = from_hierarchy.unionByName(whole).where(F.col("via_ingredient_rxcui").isNotNull()).distinct()
    routes = keyed.join(
        disease, (keyed.via_ingredient_rxcui == disease.via_ingredient_rxcui) & (keyed.tty == disease.via_ingredient_tty)
    ).select(*product_cols, disease["*"])
    return routes.select(
        *product_cols,
        "via_ingredient_rxcui",
        "via_ingredient_name",
        "via_ingredient_tty",
        "rela",
        "rela_source",
        "class_id",
        "class_name",
        "class_type",
        "disease_id",
        "disease_source",
        "disease_name",
    ).distinct()


def ndc_classes(atoms: DataFrame, attrs: DataFrame, classes: DataFrame, sources=CLASS_SOURCES) -> DataFrame:
    """Package codes of terminology products with their classes from each class source."""
    codes = attrs.where((F.col("atn") == "NDC") & (F.col("sab") == "RXNORM")).select(
        "rxaui", F.col("atv").alias("clinical_product_ndc")
    )
    named = atoms.where(F.col("sab") == "RXNORM").select(
        "rxaui", F.col("rxcui").alias("clinical_product_rxcui"), F.col("str").alias("clinical_product_name")
    )
    products = codes.join(named, "rxaui")
    chosen = classes.where(F.col("rela_source").isin(*sources)).select(
        F.col("rela_source").alias("class_source"),
        F.col("rxcui").alias("clinical_product_rxcui"),
        F.col("class_id").alias("clinical_product_class_code"),
        F.col("class_name").alias("clinical_product_class_name"),
    )
    return products.join(chosen, "clinical_product_rxcui").select(
        "class_source",
        "clinical_product_ndc",
        "clinical_product_rxcui",
        "clinical_product_name",
        "clinical_product_class_code",
        "clinical_product_class_name",
    ).distinct()


def atc_to_products(classes: DataFrame, atc: DataFrame) -> DataFrame:
    """Products with their four upper ATC levels, from the saved class responses."""
    levels = atc.select(*[f"atc_{n}_{s}" for n in (1, 2, 3, 4) for s in ("code", "name")]).distinct()
    products = classes.where(F.col("rela_source") == "ATCPROD").select(
        "rxcui", F.col("name").alias("rxnorm_description"), "class_id"
    )
    joined = products.join(levels, products.class_id == levels.atc_4_code, "left")
    return joined.select(
        "rxcui",
        "rxnorm_description",
        *[f"atc_{n}_{s}" for n in (1, 2, 3, 4) for s in ("code", "name")],
    ).distinct()


def lookup_worklists(atoms: DataFrame, classes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Keys that still need enrichment calls, by kind."""
    rx = atoms.where(F.col("sab") == "RXNORM")
    history = rx.where(F.col("tty").isin(*PRODUCT_TTYS)).select(F.lit("history").alias("kind"), F.col("rxcui").alias("key"))
    lookups = rx.where((F.col("suppress") == "N") & F.col("tty").isin(*CLASS_LOOKUP_TTYS)).select(
        F.lit("class").alias("kind"), F.col("rxcui").alias("key")
    )
    disease = classes.where(F.col("class_type") == "DISEASE").select(
        F.lit("disease").alias("kind"), F.col("class_id").alias("key")
    )
    snomed = crosswalk.where(F.col("root_source") == "SNOMEDCT_US").select(
        F.lit("snomed").alias("kind"), F.col("ui").alias("key")
    )
    return history.unionByName(lookups).unionByName(disease).unionByName(snomed).where(F.col("key").isNotNull()).distinct()


# Administration routes of the daily-dose tables and the terminology dose forms
# each covers: (route, dose form name).
ROUTE_DOSE_FORMS = [
    ("Chewing gum", "Chewing Gum"),
    ("Inhal", "Dry Powder Inhaler"),
    ("Inhal", "Inhalation Powder"),
    ("Inhal", "Inhalation Solution"),
    ("Inhal", "Inhalation Spray"),
    ("Inhal", "Inhalation Suspension"),
    ("Inhal", "Metered Dose Inhaler"),
    ("Inhal.aerosol", "Inhalation Spray"),
    ("Inhal.aerosol", "Metered Dose Inhaler"),
    ("Inhal.powder", "Dry Powder Inhaler"),
    ("Inhal.powder", "Inhalation Powder"),
    ("Inhal.solution", "Inhalation Solution"),
    ("N", "Metered Dose Nasal Spray"),
    ("N", "Nasal Gel"),
    ("N", "Nasal Inhalant"),
    ("N", "Nasal Powder"),
    ("N", "Nasal Solution"),
    ("N", "Nasal Spray"),
    ("N", "Nasal Suspension"),
    ("N", "Powder for Nasal Solution"),
    ("O", "Chewable Bar"),
    ("O", "Chewable Extended Release Oral Tablet"),
    ("O", "Chewable Tablet"),
    ("O", "Delayed Release Oral Capsule"),
    ("O", "Delayed Release Oral Granules"),
    ("O", "Delayed Release Oral Tablet"),
    ("O", "Disintegrating Oral Tablet"),
    ("O", "Effervescent Oral Tablet"),
    ("O", "Extended Release Oral Capsule"),
    ("O", "Extended Release Oral Tablet"),
    ("O", "Extended Release Suspension"),
    ("O", "Granules for Oral Solution"),
    ("O", "Granules for Oral Suspension"),
    ("O", "Oral Capsule"),
    ("O", "Oral Cream"),
    ("O", "Oral Film"),
    ("O", "Oral Foam"),
    ("O", "Oral Gel"),
    ("O", "Oral Granules"),
    ("O", "Oral Lozenge"),
    ("O", "Oral Paste"),
    ("O", "Oral Pellet"),
    ("O", "Oral Powder"),
    ("O", "Oral Solution"),
    ("O", "Oral Spray"),
    ("O", "Oral Suspension"),
    ("O", "Oral Tablet"),
    ("O", "Oral Wafer"),
    ("O", "Powder for Oral Solution"),
    ("O", "Powder for Oral Suspension"),
    ("O", "Tablet for Oral Suspension"),
    ("P", "Auto-Injector"),
    ("P", "Cartridge"),
    ("P", "Injectable Solution"),
    ("P", "Injectable Suspension"),
    ("P", "Injection"),
    ("P", "Intraperitoneal Solution"),
    ("P", "Jet Injector"),
    ("P", "Pen Injector"),
    ("P", "Prefilled Syringe"),
    ("R", "Enema"),
    ("R", "Rectal Cream"),
    ("R", "Rectal Foam"),
    ("R", "Rectal Gel"),
    ("R", "Rectal Ointment"),
    ("R", "Rectal Solution"),
    ("R", "Rectal Spray"),
    ("R", "Rectal Suppository"),
    ("SL", "Buccal Film"),
    ("SL", "Buccal Tablet"),
    ("SL", "Sublingual Film"),
    ("SL", "Sublingual Powder"),
    ("SL", "Sublingual Tablet"),
    ("SL", "Sustained Release Buccal Tablet"),
    ("SL", "Mucosal Spray"),
    ("SL", "Mucous Membrane Topical Solution"),
    ("TD", "Medicated Patch"),
    ("TD", "Transdermal System"),
    ("V", "Douche"),
    ("V", "Vaginal Cream"),
    ("V", "Vaginal Gel"),
    ("V", "Vaginal Insert"),
    ("V", "Vaginal Ointment"),
    ("V", "Vaginal System"),
    ("implant", "Drug Implant"),
    ("implant", "Intrauterine System"),
    ("s.c. implant", "Drug Implant"),
    ("urethral", "Urethral Gel"),
    ("urethral", "Urethral Suppository"),
    ("oral aerosol", "Oral Spray"),
]


def ingredient_ddd(doses: DataFrame, atoms: DataFrame) -> DataFrame:
    """Daily doses attached to classification atoms by code."""
    atc = atoms.where(F.col("sab") == "ATC").select("rxcui", F.col("code").alias("atc_code"), F.col("str").alias("name"), "tty")
    return doses.join(atc, "atc_code").select(
        "rxcui", "atc_code", "name", "tty", "ddd", "uom", "adm_route", "note"
    ).distinct()


def product_ddd(hierarchy: DataFrame, doses: DataFrame, route_forms: DataFrame) -> DataFrame:
    """Daily doses of clinical products through their ingredient components,
    kept only where the dose's route fits the product's dose form."""
    products = hierarchy.select(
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
    ).distinct()
    dose = doses.select(F.col("rxcui").alias("ingredient_component_rxcui"), "ddd", "uom", "adm_route", "note")
    allowed = route_forms.select(F.col("route").alias("adm_route"), F.col("form").alias("dose_form_name"))
    return products.join(dose, "ingredient_component_rxcui").join(allowed, ["adm_route", "dose_form_name"], "left_semi").select(
        *products.columns, "ddd", "uom", "adm_route", "note"
    ).distinct()
