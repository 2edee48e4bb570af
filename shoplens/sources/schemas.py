"""Declared schemas of the raw input tables.

Numbers that arrive as text in purchase lines and buyer ages stay strings here;
they are parsed leniently by :mod:`shoplens.functions.numbers`.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "state_regions": _schema(("todofukenn", _S), ("region_name", _S)),
    "ec_sites": _schema(("ec_site_id", _L), ("ec_site_name", _S)),
    "categories": _schema(
        ("category_id", _L), ("category_name", _S), ("category_level", _I), ("parent_category_id", _L)
    ),
    "stores": _schema(("store_id", _L), ("store_name", _S), ("ec_site_id", _L)),
    "products": _schema(
        ("item_id", _L), ("item_name", _S), ("item_url", _S), ("store_id", _L), ("category_id", _L)
    ),
    "product_captions": _schema(("item_id", _L), ("item_url", _S), ("item_caption", _S)),
    "buyers": _schema(
        ("user_id", _L),
        ("gender_name", _S),
        ("age", _S),
        ("age_category", _S),
        ("state_name", _S),
        ("marriage_status", _S),
        ("profession_name", _S),
        ("occupation_name", _S),
    ),
    "purchases": _schema(
        ("purchase_id", _L),
        ("message_id", _S),
        ("purchased_at", T.TimestampType()),
        ("user_id", _L),
        ("destination_postal_code", _S),
    ),
    "purchase_lines": _schema(
        ("purchase_item_id", _L),
        ("purchase_id", _L),
        ("item_id", _L),
        ("unit_price", _S),
        ("amount", _S),
        ("total_price", _S),
    ),
    "shop_customers": _schema(
        ("customer_id", _L),
        ("customer_name", _S),
        ("customer_age", _I),
        ("customer_birthday", T.DateType()),
        ("customer_gender", _S),
        ("customer_location", _S),
    ),
    "shop_orders": _schema(
        ("order_id", _L),
        ("order_time", T.TimestampType()),
        ("shop_id", _L),
        ("customer_id", _L),
        ("order_amount", _L),
    ),
    "shopper_questions": _schema(("query_id", _L), ("question", _S)),
    "embeddings": _schema(
        ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", _I)
    ),
}

# The key column of every raw table: its first column.