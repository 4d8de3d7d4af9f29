"""Partner name and business model lookups extracted from the master records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode

from merchlake.functions.json_text import (
    variant_to_long,
    parse_object,
    scalar_to_string,
)
from merchlake.functions.text import map_code_to_label
from merchlake.sources.tables import Source, read_table

# Contract business model codes mapped to their Korean names.
BUSINESS_MODEL_NAMES = {
    "CM": "커뮤니티",
    "DP": "사입",
    "CO": "위탁",
    "LI": "라이선스",
    "OM": "제작외주",
    "MD": "제조납품",
    "DB": "유통",
    "AG": "운영 위수탁",
}


def artist_partner_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each artist with its partner's English name, taken from the partner's non-deleted production malls.

    An artist has one row per English name per mall, or a single row with a null name if there are none.
    """
    master = read_table(spark, source, "master_ro")
    english_names = (
        master.filter("kind = 'mall' AND profile = 'prod' AND deletedat IS NULL")
        .selectExpr("bizpartnerid AS partner_id", "explode(i18n) AS element")
        .withColumn("name", parse_object("element", "type string, text variant"))
        .filter("name.type = 'EN'")
        .select("partner_id", scalar_to_string(col("name.text")).alias("partner_nm"))
    )
    return (
        master.filter("kind = 'artist'")
        .selectExpr(
            "_id AS artist_id", "name AS artist_name", "bizpartnerid AS partner_id"
        )
        .join(english_names, "partner_id", "left")
        .select("artist_id", "artist_name", "partner_id", "partner_nm")
    )


def project_business_models(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct contracts in each project's sub-projects, with their business models.

    Sub-projects without a parsable contract ID collapse into one null contract. Unknown model codes fall back to
    the code as their name. Soft-deleted records are included because historical orders still reference them.
    """
    master = read_table(spark, source, "master_ro")
    contracts = master.filter("kind = 'contract'").selectExpr(
        "_id AS contract_id", "businessmodeltype AS bm_type"
    )
    return (
        master.filter("kind = 'contract_project'")
        .selectExpr(
            "_id AS project_id",
            "name AS project_name",
            "bizpartnerid AS partner_id",
            "subprojects",
        )
        .withColumn("element", explode("subprojects"))
        .withColumn(
            "contract_id",
            variant_to_long(
                parse_object("element", "contractId variant")["contractId"]
            ),
        )
        .join(contracts, "contract_id", "left")
        .select("project_id", "project_name", "partner_id", "contract_id", "bm_type")
        .distinct()
        .withColumn(
            "bm_type_nm",
            coalesce(map_code_to_label("bm_type", BUSINESS_MODEL_NAMES), "bm_type"),
        )
    )
