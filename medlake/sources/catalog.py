"""Declared layouts of the release files that sources publish: columns, types, dialect and required fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from medlake.functions.ndc import ndc_to_11
from medlake.sources.delimited import read_delimited


@dataclass(frozen=True)
class Layout:
    """How one source writes its files.  Columns are bound by position; ``required`` ones are never null."""

    columns: str
    required: tuple[str, ...] = ()
    sep: str = ","
    encoding: str = "UTF-8"
    header: bool = True
    quoted: bool = True
    date_format: str = "yyyy-MM-dd"
    trailing: bool = False  # each line ends with a separator
    package_code: str = ""  # column that is also wanted as an 11-digit package code

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


def _text(names: str) -> str:
    return ", ".join(f"{name} string" for name in names.split())


def _terminology(columns: str, *required: str) -> Layout:
    return Layout(columns, required, sep="|", header=False, quoted=False, trailing=True)


def _costs(channel: str) -> str:
    return (
        f"cost_type_{channel} int, cost_amt_{channel} decimal(14,2), cost_min_amt_{channel} string, cost_max_amt_{channel} decimal(14,2)"
    )


CELL = "rpt_rec_num long, wksht_cd string, line_num string, clmn_num string"
CELL_KEY = ("rpt_rec_num", "wksht_cd", "line_num", "clmn_num")

LAYOUTS = {
    # weekly acquisition-cost survey
    "nadac_prices": Layout(
        "ndc_description string, ndc string, nadac_per_unit decimal(12,5), effective_date date, pricing_unit string, "
        "pharmacy_type_indicator string, otc string, explanation_code string, classification_for_rate_setting string, "
        "corresponding_generic_drug_nadac_per_unit string, corresponding_generic_drug_effective_date date, as_of_date date",
        required=("ndc_description", "ndc", "effective_date"), date_format="MM/dd/yyyy",
    ),
    # hospital cost reports and their cells
    "hcris_reports": Layout(
        "rpt_rec_num long, prvdr_ctrl_type_cd string, prvdr_num string, npi long, rpt_stus_cd string, fy_bgn_dt date, "
        "fy_end_dt date, proc_dt date, initl_rpt_sw string, last_rpt_sw string, trnsmtl_num string, fi_num string, "
        "adr_vndr_cd string, fi_creat_dt date, util_cd string, npr_dt date, spec_ind string, fi_rcpt_dt date",
        required=("rpt_rec_num",), date_format="MM/dd/yyyy",
    ),
    "hcris_alpha": Layout(f"{CELL}, itm_alphnmrc_itm_txt string", required=CELL_KEY),
    "hcris_nmrc": Layout(f"{CELL}, itm_val_num decimal(24,6)", required=CELL_KEY),
    # substance registry
    "unii_substances": Layout(
        _text(
            "unii display_name rn ec ncit rxcui pubchem epa_comptox smsid catalogue_of_life itis ncbi plants powo grin mpns "
            "inn_id usan_id mf inchikey smiles ingredient_type substance_type uuid dailymed"
        ),
        required=("unii",), sep="\t", encoding="windows-1252",
    ),
    # display terms of prescribable drugs
    "rxterms": Layout(
        _text(
            "rxcui generic_rxcui tty full_name rxn_dose_form full_generic_name brand_name display_name route new_dose_form "
            "strength suppress_for display_name_synonym is_retired sxdg_rxcui sxdg_tty sxdg_name psn"
        ),
        required=("rxcui",), sep="|", quoted=False,
    ),
    # approved drug products with therapeutic-equivalence codes
    "orange_book": Layout(
        _text(
            "ingredient df_route trade_name applicant strength appl_type appl_no product_no te_code approval_date rld rs type "
            "applicant_full_name"
        ),
        required=("appl_type", "appl_no", "product_no"), sep="~",
    ),
    # cost sharing of drug plans
    "part_d_costs": Layout(
        "contract_id string, plan_id string, segment_id string, coverage_level int, tier int, days_supply int, "
        + ", ".join(_costs(channel) for channel in ("pref", "nonpref", "mail_pref", "mail_nonpref"))
        + ", tier_specialty_yn string, ded_applies_yn string",
        required=("contract_id", "plan_id", "segment_id"), sep="|",
    ),
    # terminology release: semantic types, vocabularies, abbreviations, retired concepts, changes of concept, retired atoms
    "rxnsty": _terminology(_text("rxcui tui stn sty atui cvf"), "rxcui"),
    "rxnsab": _terminology(
        _text("vcui rcui vsab rsab son sf sver vstart vend imeta rmeta slc scc") + ", srl int, tfr int, cfr int, "
        + _text("cxty ttyl atnl lat cenc curver sabin ssn scit"),
        "rsab",
    ),
    "rxndoc": _terminology(_text("dockey value type expl"), "dockey", "type"),
    "rxncui": _terminology(_text("cui1 ver_start ver_end cardinality cui2")),
    "rxncuichanges": _terminology(_text("rxaui code sab tty str old_rxcui new_rxcui"), "old_rxcui", "new_rxcui"),
    "rxnatomarchive": _terminology(
        _text(
            "rxaui aui str archive_timestamp created_timestamp updated_timestamp code is_brand lat last_released saui vsab rxcui "
            "sab tty merged_to_rxcui"
        ),
        "rxaui", "str", "archive_timestamp", "created_timestamp", "updated_timestamp",
    ),
    # prescription terms of pharmacy messages
    "ncpdp": Layout(
        _text(
            "ncit_subset_code ncpdp_subset_preferred_term ncit_code ncpdp_preferred_term ncpdp_synonym ncit_preferred_term "
            "nci_definition"
        ),
        sep="\t",
    ),
    # suppliers' product codes
    "qumi": Layout(
        _text(
            "ndc rxcui qumi_code package_count supplier description dosage_form dosage_route strength measure anda "
            "generic_description dea"
        ),
        package_code="ndc",
    ),
}


def read_source(spark: SparkSession, paths, layout: Layout) -> DataFrame:
    """Typed rows of a source's files.  A malformed row or a null in a required column fails whatever job reads it."""
    schema = StructType(list(layout.schema))
    if layout.trailing:
        schema = schema.add("_trailing", "string")
    rows = read_delimited(
        spark, paths, schema, sep=layout.sep, encoding=layout.encoding, header=layout.header, quoted=layout.quoted, date_format=layout.date_format
    )
    rows = rows.select(*[
        F.when(F.col(name).isNull(), F.raise_error(F.lit(f"a row without {name}"))).otherwise(F.col(name)).alias(name)
        if name in layout.required else F.col(name)
        for name in layout.schema.names
    ])
    return rows.withColumn("ndc11", ndc_to_11(layout.package_code)) if layout.package_code else rows
