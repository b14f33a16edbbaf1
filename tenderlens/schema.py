"""Award export schemas and related constants shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Export columns in source order. Columns through crit_price_weight are notice-level and repeat
# on every row of a notice; the rest are lot-level.
SOURCE_SCHEMA = StructType(
    [
        StructField("id_notice_can", LongType()),
        StructField("ted_notice_url", StringType()),
        StructField("year", IntegerType()),
        StructField("dt_dispatch", StringType()),
        StructField("cancelled", IntegerType()),
        StructField("cae_name", StringType()),
        StructField("cae_town", StringType()),
        StructField("iso_country_code", StringType()),
        StructField("iso_country_code_all", StringType()),
        StructField("cae_type", StringType()),
        StructField("eu_inst_code", StringType()),
        StructField("type_of_contract", StringType()),
        StructField("b_fra_agreement", StringType()),
        StructField("fra_estimated", StringType()),
        StructField("cpv", LongType()),
        StructField("value_euro", DoubleType()),
        StructField("value_euro_fin_1", DoubleType()),
        StructField("value_euro_fin_2", DoubleType()),
        StructField("b_eu_funds", StringType()),
        StructField("top_type", StringType()),
        StructField("b_accelerated", StringType()),
        StructField("crit_code", StringType()),
        StructField("crit_price_weight", StringType()),
        StructField("id_award", StringType()),
        StructField("id_lot_awarded", StringType()),
        StructField("info_on_non_award", StringType()),
        StructField("win_name", StringType()),
        StructField("win_nationalid", StringType()),
        StructField("win_town", StringType()),
        StructField("win_country_code", StringType()),
        StructField("b_contractor_sme", StringType()),
        StructField("number_offers", DoubleType()),
        StructField("number_tenders_other_eu", DoubleType()),
        StructField("number_tenders_non_eu", DoubleType()),
        StructField("award_est_value_euro", DoubleType()),
        StructField("award_value_euro", DoubleType()),
        StructField("award_value_euro_fin_1", DoubleType()),
        StructField("dt_award", StringType()),
    ]
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.fieldNames())

# Typed export rows. row_no is unique and follows file order.
AWARD_ROWS_SCHEMA = StructType([StructField("row_no", LongType()), *SOURCE_SCHEMA])

# Incremental batches. Rows with the same update_no are duplicates; a higher batch_no is newer.
AWARD_UPDATES_SCHEMA = StructType(
    [
        StructField("update_no", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("received_at", TimestampType()),
        *SOURCE_SCHEMA,
    ]
)

# Unparsed CSV records. record_id is unique, and the lowest ID in each file is the header.
RECORDS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("record_text", StringType()),
    ]
)

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("load_id", LongType()),
        StructField("table_name", StringType()),
        StructField("rows_loaded", LongType()),
        StructField("loaded_at", TimestampType()),
        StructField("source_file", StringType()),
    ]
)

# An export is rejected if any of these columns is missing.
REQUIRED_COLUMNS = (
    "id_notice_can",
    "year",
    "iso_country_code",
    "top_type",
    "value_euro_fin_2",
    "dt_award",
)

# Columns dropped during cleaning because they are at least 70% empty in the 2018-2023 export.
SPARSE_COLUMNS = (
    "iso_country_code_all",
    "eu_inst_code",
    "b_accelerated",
    "info_on_non_award",
    "fra_estimated",
    "number_tenders_non_eu",
    "number_tenders_other_eu",
    "win_nationalid",
)

DATE_COLUMNS = ("dt_dispatch", "dt_award")

# The notice-level and lot-level value columns used in analyses.
CAPPED_COLUMNS = ("value_euro_fin_2", "award_value_euro_fin_1")

# Values are capped at the 99th percentile of notice values in the 2018-2023 export.
VALUE_CAP_EUR = 103_891_989.0

# Publication years in the study period.
STUDY_YEARS = range(2018, 2024)

# Delimiter between the members of a winning consortium within a single field.
MEMBER_SEPARATOR = "---"
