"""Schemas for the report tables, lookup tables and raw inputs.

All report and lookup columns are nullable strings, so malformed values cannot fail a load.
"""

from collections.abc import Iterable

from pyspark.sql.types import StringType, StructField, StructType

CURRENT = "current"
LEGACY = "legacy"
ERAS = (CURRENT, LEGACY)

# Download feed for drug products, in addition to the one feed per era.
PRODUCT_FEED = "products"

# Subjects in a release: reports, drugs, indications, outcomes, reactions, report sources, therapy periods.
SUBJECTS = ("demo", "drug", "indi", "outc", "reac", "rpsr", "ther")

# Columns of the fourteen report tables, in the order in which the agency publishes them.
_LAYOUTS = {
    "demo": """primaryid caseid caseversion i_f_code event_dt mfr_dt init_fda_dt fda_dt rept_cod auth_num
        mfr_num mfr_sndr lit_ref age age_cod age_grp sex e_sub wt wt_cod rept_dt to_mfr occp_cod
        reporter_country occr_country""",
    "drug": """primaryid caseid drug_seq role_cod drugname prod_ai val_vbm route dose_vbm cum_dose_chr
        cum_dose_unit dechal rechal lot_num exp_dt nda_num dose_amt dose_unit dose_form dose_freq""",
    "indi": "primaryid caseid indi_drug_seq indi_pt",
    "outc": "primaryid caseid outc_cod",
    "reac": "primaryid caseid pt drug_rec_act",
    "rpsr": "primaryid caseid rpsr_cod",
    "ther": "primaryid caseid dsg_drug_seq start_dt end_dt dur dur_cod",
    "demo_legacy": """isr case_no i_f_cod foll_seq image event_dt mfr_dt fda_dt rept_cod mfr_num mfr_sndr
        age age_cod gndr_cod e_sub wt wt_cod rept_dt occp_cod death_dt to_mfr confid reporter_country""",
    "drug_legacy": """isr drug_seq role_cod drugname val_vbm route dose_vbm dechal rechal lot_num exp_dt
        nda_num""",
    "indi_legacy": "isr drug_seq indi_pt",
    "outc_legacy": "isr outc_cod",
    "reac_legacy": "isr pt",
    "rpsr_legacy": "isr rpsr_cod",
    "ther_legacy": "isr drug_seq start_dt end_dt dur dur_cod",
}
REPORT_COLUMNS = {table: tuple(layout.split()) for table, layout in _LAYOUTS.items()}

# Older header names accepted as column aliases in current-era files.
HEADER_ALIASES = {"demo": {"sex": "gndr_cod"}, "drug": {"lot_num": "lot_nbr"}}

# Fields of the published drug product file, in file order.
PRODUCT_FIELDS = tuple(
    """ingredient dfroute trade_name applicant strength appl_type appl_no product_no te_code approval_date
    rld rs type applicant_full_name""".split()
)
COUNTRY_FIELDS = ("country_name", "country_code")

RELEASE = "release_qtr"

# Report IDs are assigned independently in each era, so the report key must include the era.
REPORT_ID = {CURRENT: "primaryid", LEGACY: "isr"}
REPORT_KEY = ("report_id", "era")

# Two cases are duplicates if they match on the demographics and on both name lists.
DEMOGRAPHICS = ("event_dt", "age", "sex", "reporter_country")
NAME_LISTS = ("drugname_list", "reac_pt_list")
FINGERPRINT = DEMOGRAPHICS + NAME_LISTS

# Primary and secondary suspect drugs, as opposed to concomitant and interacting ones.
SUSPECT_ROLES = ("PS", "SS")

# Outcome codes and their labels, in descending order of severity.
OUTCOMES = {
    "DE": "death",
    "LT": "life_threatening",
    "HO": "hospitalized",
    "DS": "disabled",
    "CA": "congenital",
    "RI": "intervention",
    "OT": "other_serious",
}


def table_name(subject: str, era: str) -> str:
    """Return the table name for a subject and era, such as ``drug`` or ``drug_legacy``."""
    return subject if era == CURRENT else f"{subject}_{LEGACY}"


def text_schema(columns: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(column, StringType()) for column in columns])


INPUT_SCHEMAS: dict[str, StructType | str] = {
    **{
        table: text_schema([*columns, RELEASE])
        for table, columns in REPORT_COLUMNS.items()
    },
    "country_code": text_schema(COUNTRY_FIELDS),
    "release_lines": "file_name string, era string, line_no bigint, line string",
    "lookup_lines": "file_name string, line_no bigint, line string",
    "legacy_manifest": "entry_id bigint, url string",
    "downloads": (
        "download_id bigint, feed string, kind string, url string, file_name string, "
        "fetched_at timestamp, html string, zip_bytes binary"
    ),
}
