"""Saved web-service responses: pick the usable ones and flatten their JSON.

Responses are rows of (source, url, fetched_at, http_status, body).  Only
successful calls (status 200 with a body) count, and a URL fetched more than
once counts once, with its latest successful body.  Bodies are parsed with
``from_json`` against a declared schema, then exploded with generators, so the
whole flattening runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()


def successful(responses: DataFrame, source: str, once_per_url: bool = True) -> DataFrame:
    """Successful responses of one source; with ``once_per_url`` the latest body per URL.

    The per-URL choice is a partial aggregation (max of (fetched_at, body)),
    so repeated fetches are reduced before the shuffle.
    """
    ok = responses.where(
        (F.col("source") == source) & (F.col("http_status") == 200) & F.col("body").isNotNull()
    ).select("url", "fetched_at", "body")
    if not once_per_url:
        return ok
    return (
        ok.groupBy("url")
        .agg(F.max(F.struct("fetched_at", "body")).alias("latest"))
        .select("url", F.col("latest.fetched_at").alias("fetched_at"), F.col("latest.body").alias("body"))
    )


def _fields(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


CLASS_RESPONSE = T.StructType(
    [
        T.StructField(
            "rxclassDrugInfoList",
            T.StructType(
                [
                    T.StructField(
                        "rxclassDrugInfo",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("minConcept", _fields("rxcui", "name", "tty")),
                                    T.StructField(
                                        "rxclassMinConceptItem", _fields("classId", "className", "classType")
                                    ),
                                    T.StructField("rela", S),
                                    T.StructField("relaSource", S),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

NDC_HISTORY_RESPONSE = T.StructType(
    [
        T.StructField(
            "historicalNdcConcept",
            T.StructType(
                [
                    T.StructField(
                        "historicalNdcTime",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("status", S),
                                    T.StructField("rxcui", S),
                                    T.StructField(
                                        "ndcTime",
                                        T.ArrayType(
                                            T.StructType(
                                                [
                                                    T.StructField("ndc", T.ArrayType(S)),
                                                    T.StructField("startDate", S),
                                                    T.StructField("endDate", S),
                                                ]
                                            )
                                        ),
                                    ),
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

CROSSWALK_RESPONSE = T.StructType(
    [
        T.StructField(
            "result",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("rootSource", S),
                        T.StructField("ui", S),
                        T.StructField("name", S),
                        T.StructField("obsolete", T.BooleanType()),
                    ]
                )
            ),
        )
    ]
)

RELATIONS_RESPONSE = T.StructType(
    [T.StructField("result", T.ArrayType(_fields("additionalRelationLabel", "relatedId", "relatedIdName")))]
)

DESCENDANTS_RESPONSE = T.StructType([T.StructField("result", T.ArrayType(_fields("ui", "name")))])

# Text fields of a recall report, in published order.
RECALL_FIELDS = [
    "recall_number",
    "status",
    "classification",
    "product_type",
    "event_id",
    "recalling_firm",
    "address_1",
    "address_2",
    "city",
    "state",
    "postal_code",
    "country",
    "voluntary_mandated",
    "initial_firm_notification",
    "distribution_pattern",
    "product_description",
    "product_quantity",
    "reason_for_recall",
    "recall_initiation_date",
    "center_classification_date",
    "report_date",
    "code_info",
]

RECALL_RESPONSE = T.StructType(
    [
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [T.StructField(n, S) for n in RECALL_FIELDS]
                    + [T.StructField("openfda", T.MapType(S, T.ArrayType(S)))]
                )
            ),
        )
    ]
)

RETAIL_RESPONSE = T.StructType(
    [T.StructField("results", T.ArrayType(_fields("ndc", "medication_name", "unit_price", "unit_billing_price")))]
)


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def class_responses_flatten(responses: DataFrame) -> DataFrame:
    """One row per concept and class membership of saved drug-class responses."""
    parsed = successful(responses, "rxclass").select(F.from_json("body", CLASS_RESPONSE).alias("j"))
    items = parsed.select(F.explode("j.rxclassDrugInfoList.rxclassDrugInfo").alias("d"))
    return items.select(
        F.col("d.minConcept.rxcui").alias("rxcui"),
        _blank(F.col("d.minConcept.name")).alias("name"),
        _blank(F.col("d.minConcept.tty")).alias("tty"),
        _blank(F.col("d.rela")).alias("rela"),
        _blank(F.col("d.rxclassMinConceptItem.classId")).alias("class_id"),
        _blank(F.col("d.rxclassMinConceptItem.className")).alias("class_name"),
        _blank(F.col("d.rxclassMinConceptItem.classType")).alias("class_type"),
        _blank(F.col("d.relaSource")).alias("rela_source"),
    ).distinct()


def ndc_history_flatten(responses: DataFrame) -> DataFrame:
    """Package-code assignment rows of saved code-history responses."""
    parsed = successful(responses, "ndc_history").select(
        F.regexp_extract("url", r"rxcui/([0-9]+)", 1).alias("rxcui"),
        F.from_json("body", NDC_HISTORY_RESPONSE).alias("j"),
    )
    times = parsed.select("rxcui", F.explode("j.historicalNdcConcept.historicalNdcTime").alias("h"))
    spans = times.select("rxcui", "h.status", F.col("h.rxcui").alias("related_rxcui"), F.explode("h.ndcTime").alias("t"))
    single = F.size("t.ndc") == 1
    return spans.select(
        F.when(single, F.get(F.col("t.ndc"), 0)).alias("ndc"),
        F.when(~single, F.col("t.ndc")).alias("rxcui_list"),
        F.col("t.startDate").alias("start_date"),
        F.col("t.endDate").alias("end_date"),
        "status",
        "related_rxcui",
        F.nullif("rxcui", F.lit("")).alias("rxcui"),
    ).distinct()


def latest_ndc_assignments(history: DataFrame) -> DataFrame:
    """The current concept of each package code: its unique row with the latest end date."""
    from pyspark.sql.window import Window

    per_code = Window.partitionBy("ndc")
    latest = history.where(F.col("ndc").isNotNull()).withColumn("latest_end", F.max("end_date").over(per_code))
    at_latest = latest.where(F.col("end_date") == F.col("latest_end")).withColumn(
        "n_latest", F.count(F.lit(1)).over(per_code)
    )
    return at_latest.where(F.col("n_latest") == 1).select(
        "ndc", "start_date", "end_date", "status", "related_rxcui", "rxcui"
    )


def crosswalk_flatten(responses: DataFrame) -> DataFrame:
    """MeSH-to-SNOMED crosswalk rows of saved crosswalk responses."""
    parsed = successful(responses, "umls_mesh").select(
        F.concat(F.lit("D"), F.regexp_extract("url", r"/MSH/D([0-9]+)", 1)).alias("mesh_code"),
        F.from_json("body", CROSSWALK_RESPONSE).alias("j"),
    )
    return parsed.select("mesh_code", F.explode("j.result").alias("r")).select(
        "mesh_code",
        F.col("r.rootSource").alias("root_source"),
        F.col("r.ui").alias("ui"),
        F.col("r.name").alias("name"),
        F.col("r.obsolete").alias("obsolete"),
    ).distinct()


def bridge_crosswalk(crosswalk: DataFrame, responses: DataFrame) -> DataFrame:
    """The crosswalk extended with ICD-10 codes reached through SNOMED 'mapped_to' relations."""
    relations = successful(responses, "umls_snomed").select(
        F.regexp_extract("url", r"/SNOMEDCT_US/([0-9]+)", 1).alias("ui"),
        F.explode(F.from_json("body", RELATIONS_RESPONSE)["result"]).alias("r"),
    )
    mapped = relations.where(
        (F.col("r.additionalRelationLabel") == "mapped_to")
        & F.col("r.relatedId").contains("/ICD10/")
    ).select(
        "ui",
        F.substring_index(F.col("r.relatedId"), "/ICD10/", -1).alias("icd"),
        F.col("r.relatedIdName").alias("icd_name"),
    )
    snomed = crosswalk.where(F.col("root_source") == "SNOMEDCT_US").select("mesh_code", "ui")
    new_rows = (
        snomed.join(mapped, "ui")
        .groupBy("mesh_code", "icd")
        .agg(F.min("icd_name").alias("name"))
        .select(
            "mesh_code",
            F.lit("ICD10CM").alias("root_source"),
            F.col("icd").alias("ui"),
            "name",
            F.lit(False).alias("obsolete"),
        )
    )
    return crosswalk.unionByName(new_rows)


def descendants(responses: DataFrame) -> DataFrame:
    """(code, descendant ui) pairs of saved descendant responses; the code is the URL's last code."""
    parsed = successful(responses, "umls_descendants").select(
        "url", F.explode(F.from_json("body", DESCENDANTS_RESPONSE)["result"]).alias("r")
    )
    return parsed.select("url", F.col("r.ui").alias("ui")).distinct()


def recall_reports(responses: DataFrame) -> DataFrame:
    """One typed row per recall of the saved recall pages; a recall without a number fails the load."""
    pages = successful(responses, "enforcement", once_per_url=False)
    elements = pages.select(F.explode(F.from_json("body", RECALL_RESPONSE)["results"]).alias("r"))
    checked = F.when(
        F.col("r.recall_number").isNull(), F.raise_error(F.lit("recall report without recall_number"))
    ).otherwise(F.col("r.recall_number"))
    openfda = F.coalesce(F.col("r.openfda"), F.create_map().cast("map<string,array<string>>"))
    rows = elements.select(
        checked.alias("recall_number"),
        *[F.col(f"r.{n}").alias(n) for n in RECALL_FIELDS[1:]],
        openfda.alias("openfda"),
    )
    # Maps cannot be compared, so duplicates are removed on a sorted-entries key.
    key = F.to_json(F.array_sort(F.map_entries("openfda")))
    return rows.withColumn("_openfda_key", key).dropDuplicates(RECALL_FIELDS + ["_openfda_key"]).drop("_openfda_key")


def retail_prices(responses: DataFrame) -> DataFrame:
    """One row per listed retail price, prices kept as written."""
    pages = successful(responses, "retail", once_per_url=False)
    elements = pages.select(F.explode(F.from_json("body", RETAIL_RESPONSE)["results"]).alias("r"))
    return elements.select("r.ndc", "r.medication_name", "r.unit_price", "r.unit_billing_price").distinct()
