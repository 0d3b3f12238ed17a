"""Map reported drugs to products, ingredients and synonyms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    struct,
    when,
)

from casemill.functions.numbers import normalize_application_number
from casemill.functions.text import clean_name
from casemill.operators import vocabulary
from casemill.operators.components import label_groups, build_star_edges
from casemill.operators.harmonize import (
    select_both_eras,
    select_era_rows,
    union_by_name,
)
from casemill.operators.joins import Lookup, null_safe_join, join_one_to_one
from casemill.operators.keyed import first_per_key
from casemill.operators.lookups import read_products
from casemill.schemas import CURRENT, LEGACY
from casemill.sources.scratch import materialize_all
from casemill.sources.tables import InputTables
from casemill.sources.warehouse import Warehouse


def link_drugs_to_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each drug row that has an application number to the first product listed under that number."""
    tables = InputTables(spark, data_dir)
    product_cols = ("appl_no", "ingredient", "trade_name", "drug_form")
    products = read_products(tables["lookup_lines"]).withColumn(
        "number", normalize_application_number("appl_no")
    )
    first_products = first_per_key(
        products.dropna(subset="number"),
        ["number"],
        [asc_nulls_last("product_no"), "line_no"],
    )

    drugs = select_both_eras(tables, "drug", "drug_seq", "nda_num").filter(
        isnotnull("nda_num")
    )
    normalized = drugs.withColumn("number", normalize_application_number("nda_num"))
    joined = null_safe_join(
        normalized,
        Lookup.store(first_products.select("number", *product_cols)),
        ["number"],
        "left",
    )
    return joined.select("era", "report_id", "drug_seq", "nda_num", *product_cols)


def map_drug_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a mapping from each drug name to the longest product or ingredient term it contains and its ingredient."""
    tables = InputTables(spark, data_dir)
    names, terms = materialize_all(
        vocabulary.count_drug_mentions(tables), vocabulary.product_terms(tables)
    )
    match_type = (
        when(isnull("term"), "none")
        .when(col("term") == col("name"), "whole")
        .otherwise("inside")
    )
    joined = join_one_to_one(
        names, vocabulary.match_longest_term(names, terms), ["name"], "left"
    )
    mapping = joined.select(
        "name", "mentions", match_type.alias("match_type"), "term", "ingredient"
    )
    return Warehouse(spark, out_dir).replace_table("drug_name_map", mapping)


def match_misspelled_drugs(
    spark: SparkSession, data_dir: str, *, max_distance: int = 2, min_length: int = 5
) -> DataFrame:
    """Fuzzy match unrecognized drug names to the nearest product or ingredient name within ``max_distance`` edits.

    ``candidates`` counts the terms tied at the minimum distance. A value above 1 needs manual review.
    """
    tables = InputTables(spark, data_dir)
    names, terms = materialize_all(
        vocabulary.count_drug_mentions(tables), vocabulary.product_terms(tables)
    )
    unmatched = names.filter(length("name") >= min_length).join(
        terms, col("name") == col("term"), "anti"
    )
    by_distance = (
        vocabulary.terms_within_distance(unmatched, terms, max_distance)
        .groupBy("name", "mentions", "distance")
        .agg(F.min("term").alias("term"), count("*").alias("candidates"))
    )
    nearest = first_per_key(by_distance, ["name"], ["distance"])
    return nearest.select("name", "term", "distance", "candidates", "mentions")


def backfill_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drug rows, filling missing active ingredients with the most frequent value for the drug name."""
    tables = InputTables(spark, data_dir)
    name = clean_name("drugname")
    current = select_era_rows(
        tables, "drug", CURRENT, "drug_seq", "drugname", "prod_ai"
    ).withColumn("name", name)
    legacy = select_era_rows(tables, "drug", LEGACY, "drug_seq", "drugname").withColumn(
        "name", name
    )

    ingredient_counts = (
        current.filter(isnotnull("prod_ai") & isnotnull("name"))
        .groupBy("name", "prod_ai")
        .count()
    )
    most_frequent = first_per_key(
        ingredient_counts, ["name"], [desc("count"), "prod_ai"]
    )
    ingredient_lookup = Lookup.store(
        most_frequent.select("name", col("prod_ai").alias("usual"))
    )
    origin = (
        when(isnotnull("prod_ai"), "reported")
        .when(isnotnull("usual"), "inferred")
        .otherwise("none")
    )
    drugs = null_safe_join(
        union_by_name([current, legacy]), ingredient_lookup, ["name"], "left"
    )
    backfilled = drugs.withColumns(
        {"prod_ai": coalesce("prod_ai", "usual"), "origin": origin}
    )
    return backfilled.select(
        "era", "report_id", "drug_seq", "drugname", "prod_ai", "origin"
    )


def drug_synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drug names connected by shared application numbers and label each group with its most frequent name."""
    tables = InputTables(spark, data_dir)
    applications = select_both_eras(tables, "drug", "drugname", "nda_num").filter(
        isnotnull("nda_num")
    )
    applications = applications.select(
        clean_name("drugname").alias("name"),
        normalize_application_number("nda_num").alias("number"),
    )
    names, applications = materialize_all(
        vocabulary.count_drug_mentions(tables), applications.distinct()
    )
    most_frequent = F.min(struct(-col("mentions"), "name"))["name"]
    return label_groups(
        names,
        "name",
        build_star_edges(applications, "name", "number"),
        most_frequent,
        "preferred_name",
    )
