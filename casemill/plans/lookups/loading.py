"""Jobs that load lookup tables from files and compare two editions of the product list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, struct, when

from casemill.functions.text import clean_name, concat_matching_names
from casemill.operators import lookups
from casemill.operators.harmonize import with_country_code
from casemill.operators.keyed import first_per_key
from casemill.operators.vocabulary import terms_within_distance
from casemill.schemas import PRODUCT_FIELDS
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse

PRODUCT_KEY = ["appl_no", "product_no"]


def store_products(
    lines: DataFrame, warehouse: Warehouse, *lineage_columns: str
) -> DataFrame:
    """Replace ``nda`` from the product file in ``lines``, quarantining lines with the wrong field count."""
    stored = warehouse.replace_tables(
        nda=lookups.read_products(lines).select(
            *lineage_columns, *lookups.PRODUCT_COLUMNS
        ),
        rejected_product_lines=lookups.rejected_product_lines(lines),
    )
    return stored["nda"]


def load_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tilde-delimited product list into ``nda``, splitting dosage form and route into separate columns."""
    return store_products(
        InputTables(spark, data_dir)["lookup_lines"], Warehouse(spark, out_dir)
    )


def load_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the standard country names and their aliases into ``country_code``, reporting name conflicts."""
    lines = InputTables(spark, data_dir)["lookup_lines"]
    countries = lookups.read_country_codes(lines)
    stored = Warehouse(spark, out_dir).replace_tables(
        country_code=countries,
        country_name_clashes=countries.filter("name_clash"),
        rejected_country_lines=lookups.rejected_country_lines(lines),
    )
    return stored["country_code"]


def suggest_country_aliases(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2
) -> DataFrame:
    """Suggest aliases by fuzzy matching each unmapped legacy country spelling to the closest lookup name.

    Reports with an unmapped spelling have no country code and so cannot be matched. A ``distance`` of 0 means
    the lookup failed only because of leading or trailing spaces.
    """
    tables = InputTables(spark, data_dir)
    spellings = (
        tables["demo_legacy"]
        .groupBy("reporter_country")
        .agg(count("*").alias("reports"))
    )
    unmapped = (
        with_country_code(spellings, tables["country_code"])
        .filter(isnull("country_code"))
        .drop("country_code")
    )
    countries = tables["country_code"].withColumn("term", clean_name("country_name"))
    candidates = terms_within_distance(
        unmapped.withColumn("name", clean_name("reporter_country")),
        countries,
        max_distance,
    )
    best_matches = first_per_key(
        candidates.join(countries, "term"),
        ["reporter_country"],
        ["distance", "country_name"],
    )
    return best_matches.select(
        "reporter_country", "reports", "country_name", "country_code", "distance"
    )


def product_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or changed in the latest edition, with the fields that differ."""
    lines = InputTables(spark, data_dir)["lookup_lines"]
    non_key_fields = [field for field in PRODUCT_FIELDS if field not in PRODUCT_KEY]

    def read_edition(file_name: str, alias: str) -> DataFrame:
        products = lookups.read_products(lines, file_name).dropna(subset=PRODUCT_KEY)
        deduplicated = first_per_key(products, PRODUCT_KEY, [desc("line_no")])
        return deduplicated.select(*PRODUCT_KEY, struct(*non_key_fields).alias(alias))

    old, new = col("old"), col("new")
    changed_fields = concat_matching_names(
        {field: ~old[field].eqNullSafe(new[field]) for field in non_key_fields}
    )
    return (
        read_edition(lookups.PREVIOUS_PRODUCT_FILE, "old")
        .join(read_edition(lookups.PRODUCT_FILE, "new"), PRODUCT_KEY, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *PRODUCT_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_fields).alias(
                "changed_fields"
            ),
            old["type"].alias("old_type"),
            new["type"].alias("new_type"),
        )
    )
