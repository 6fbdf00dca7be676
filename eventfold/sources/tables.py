"""Declared schemas of the raw tables, and a reader that applies them.

Every read names its schema, so a column that changes type upstream fails
loudly instead of being inferred differently from run to run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "offline_offers": "user_id bigint, merchant_id bigint, coupon_id string, discount_rate string, "
    "distance string, date_received string, date_pay string",
    "online_offers": "user_id bigint, merchant_id bigint, action int, coupon_id string, discount_rate string, "
    "date_received string, date_pay string",
    "offers_to_score": "user_id bigint, merchant_id bigint, coupon_id string, discount_rate string, "
    "distance string, date_received string",
    "offer_predictions": "model string, user_id bigint, coupon_id string, date_received string, label bigint, "
    "prediction_result bigint, prediction_score double",
    "behaviour_log": "user_id bigint, item_id bigint, behavior_type int, user_geohash string, "
    "item_category bigint, time string",
    "item_catalogue": "item_id bigint, item_geohash string, item_category bigint",
    "loans": "uid bigint, loan_time timestamp_ntz, loan_amount double, plannum int",
    "borrowers": "uid bigint, age int, sex int, active_date date, `limit` double, loan_sum_next double",
    "borrower_orders": "uid bigint, buy_time date, price double, qty int, cate_id int, discount double",
    "shop_orders": "user_id bigint, sku_id bigint, o_id bigint, o_date date, o_area int, o_sku_num int, cate int",
    "driving_points": "terminal_no bigint, time bigint, trip_id int, longitude double, latitude double, "
    "direction double, height double, speed double, callstate int, y double",
    "ad_impressions": "instance_id bigint, item_id bigint, item_category_list string, item_property_list string, "
    "item_brand_id bigint, item_city_id bigint, item_price_level int, item_sales_level int, "
    "item_collected_level int, item_pv_level int, user_id bigint, user_gender_id int, user_age_level int, "
    "user_occupation_id int, user_star_level int, context_id bigint, context_timestamp bigint, "
    "context_page_id int, predict_category_property string, shop_id bigint, shop_review_num_level int, "
    "shop_review_positive_rate double, shop_star_level int, shop_score_service double, "
    "shop_score_delivery double, shop_score_description double, is_trade int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "word_vectors": "line_no bigint, line string",
    "health_exams": "exam_id bigint, sex string, age int, exam_date string, clinic string, smoking string, "
    "triglyceride double, cholesterol double, hdl double, ldl double, alt double, ast double, urea double, "
    "creatinine double, uric_acid double, white_cells double, haemoglobin double, hepatitis_antigen double, glucose double",
    "spectra": "spectrum_id bigint, flux array<double>",
    "spectrum_index": "spectrum_id bigint, class string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when a scan yields fewer splits than there are cores.

    A large table arrives in many splits and is returned untouched; a small
    file of one or two row groups would otherwise be typed and parsed by a
    single task while the other cores idle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str, keep_order: bool = False) -> DataFrame:
    """Read one raw table of ``data_dir`` with its declared schema.

    ``keep_order`` keeps the stored row order (one split per row group, in
    file order) for jobs that read order itself; otherwise a narrow scan is
    spread over the cores.
    """
    df = spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))
    return df if keep_order else spread(df)
