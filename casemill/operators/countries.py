"""Default country lookup, used when none is provided: the ISO 3166-1 list plus aliases found in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casemill.functions.text import fold_case
from casemill.schemas import COUNTRY_FIELDS, text_schema
from casemill.sources.tables import create_small_df

# ISO 3166-1 short names (as of 2015) that differ from the common English name, keyed by country code.
FORMAL_NAMES = {
    "BN": "Brunei Darussalam",
    "BO": "Bolivia (Plurinational State of)",
    "BQ": "Bonaire, Sint Eustatius and Saba",
    "CD": "Congo (Democratic Republic of the)",
    "CG": "Congo",
    "CV": "Cabo Verde",
    "CZ": "Czech Republic",
    "FK": "Falkland Islands (Malvinas)",
    "FM": "Micronesia (Federated States of)",
    "GB": "United Kingdom of Great Britain and Northern Ireland",
    "GS": "South Georgia and the South Sandwich Islands",
    "HK": "Hong Kong",
    "HM": "Heard Island and McDonald Islands",
    "IR": "Iran (Islamic Republic of)",
    "KP": "Korea (Democratic People's Republic of)",
    "KR": "Korea (Republic of)",
    "LA": "Lao People's Democratic Republic",
    "MD": "Moldova (Republic of)",
    "MF": "Saint Martin (French part)",
    "MK": "Macedonia (the former Yugoslav Republic of)",
    "MM": "Myanmar",
    "MO": "Macao",
    "PN": "Pitcairn",
    "PS": "Palestine, State of",
    "RU": "Russian Federation",
    "SH": "Saint Helena, Ascension and Tristan da Cunha",
    "ST": "Sao Tome and Principe",
    "SX": "Sint Maarten (Dutch part)",
    "SY": "Syrian Arab Republic",
    "SZ": "Swaziland",
    "TR": "Turkey",
    "TW": "Taiwan, Province of China",
    "TZ": "Tanzania, United Republic of",
    "UM": "United States Minor Outlying Islands",
    "US": "United States of America",
    "VA": "Holy See",
    "VE": "Venezuela (Bolivarian Republic of)",
    "VG": "Virgin Islands (British)",
    "VI": "Virgin Islands (U.S.)",
    "VN": "Viet Nam",
}

# Country names found in legacy reports but not in the ISO 3166-1 list, mapped to their country codes.
COUNTRY_ALIASES = {
    "ALAND ISLANDS": "AX",
    "BOLIVIA": "BO",
    "BOSNIA AND HERZEGOWINA": "BA",
    "CAPE VERDE": "CV",
    "CONGO, THE DEMOCRATIC REPUBLIC OF THE": "CD",
    "COTE D'IVOIRE": "CI",
    "CROATIA (local name: Hrvatska)": "HR",
    "CURACAO": "CW",
    "European Union": "??",
    "FRANCE, METROPOLITAN": "FR",
    "KOREA, DEMOCRATIC PEOPLE'S REPUBLIC OF": "KP",
    "KOREA, REPUBLIC OF": "KR",
    "LIBYAN ARAB JAMAHIRIYA": "LY",
    "MACAU": "MO",
    "MACEDONIA, THE FORMER YUGOSLAV REPUBLIC OF": "MK",
    "MICRONESIA, FEDERATED STATES OF": "FM",
    "MOLDOVA, REPUBLIC OF": "MD",
    "NETHERLANDS ANTILLES": "AN",
    "NETHERLANDS ANTILLES (retired code)": "AN",
    "PALESTINIAN TERRITORY, OCCUPIED": "PS",
    "REUNION": "RE",
    "SERBIA AND MONTENEGRO": "CS",
    "SERBIA AND MONTENEGRO (see individual countries)": "CS",
    "SLOVAKIA (Slovak Republic)": "SK",
    "SVALBARD AND JAN MAYEN ISLANDS": "SJ",
    "UNITED KINGDOM": "GB",
    "UNITED STATES": "US",
    "VATICAN CITY STATE (HOLY SEE)": "VA",
    "VENEZUELA": "VE",
    "WALLIS AND FUTUNA ISLANDS": "WF",
    "YUGOSLAVIA": "YU",
    "ZAIRE": "CD",
}


def standard_countries(spark: SparkSession) -> DataFrame:
    """Return every ISO 3166-1 code with its short name. Codes and common names come from Java's locale data."""
    locale = getattr(spark._jvm, "java.util.Locale")
    english = locale.ENGLISH

    def get_common_name(code: str) -> str:
        display_name = locale("", code).getDisplayCountry(english)
        return (
            display_name.replace("&", "and")
            .replace("St. ", "Saint ")
            .replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")
        )

    rows = [
        (FORMAL_NAMES.get(code) or get_common_name(code), code)
        for code in locale.getISOCountries()
    ]
    return create_small_df(spark, rows, text_schema(COUNTRY_FIELDS))


def append_country_aliases(
    countries: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Append the given or built-in ``aliases`` whose names are not already in ``countries`` (case-insensitive)."""
    if aliases is None:
        aliases = create_small_df(
            countries.sparkSession, COUNTRY_ALIASES.items(), text_schema(COUNTRY_FIELDS)
        )
    known_names = countries.select(fold_case("country_name").alias("known"))
    new_aliases = aliases.join(
        known_names, fold_case("country_name") == col("known"), "anti"
    )
    return countries.select(*COUNTRY_FIELDS).unionByName(new_aliases)
