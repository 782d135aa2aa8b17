"""Declared layouts of the raw and cleansed layers.

Every column is nullable and column order matters: extracts are bound by
position.  Ids are 64-bit.  String widths are the raw layer's declared
``varchar`` sizes; the loader enforces them because a Parquet write does not.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "crm_cust_info": _struct(
        ("cst_id", _L), ("cst_key", _S), ("cst_firstname", _S), ("cst_lastname", _S),
        ("cst_marital_status", _S), ("cst_gndr", _S), ("cst_create_date", _D),
    ),
    "crm_prd_info": _struct(
        ("prd_id", _L), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _TS), ("prd_end_dt", _TS),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _I), ("sls_ship_dt", _I), ("sls_due_dt", _I),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_cust_az12": _struct(("cid", _S), ("bdate", _D), ("gen", _S)),
    "erp_loc_a101": _struct(("cid", _S), ("cntry", _S)),
    "erp_px_cat_g1v2": _struct(("id", _S), ("cat", _S), ("subcat", _S), ("maintenance", _S)),
}

SILVER = {
    "crm_cust_info": RAW["crm_cust_info"],
    "crm_prd_info": _struct(
        ("prd_id", _L), ("cat_id", _S), ("prd_key", _S), ("prd_nm", _S), ("prd_cost", _I),
        ("prd_line", _S), ("prd_start_dt", _D), ("prd_end_dt", _D),
    ),
    "crm_sales_details": _struct(
        ("sls_ord_num", _S), ("sls_prd_key", _S), ("sls_cust_id", _L),
        ("sls_order_dt", _D), ("sls_ship_dt", _D), ("sls_due_dt", _D),
        ("sls_sales", _I), ("sls_quantity", _I), ("sls_price", _I),
    ),
    "erp_cust_az12": RAW["erp_cust_az12"],
    "erp_loc_a101": RAW["erp_loc_a101"],
    "erp_px_cat_g1v2": RAW["erp_px_cat_g1v2"],
}

# Declared raw text widths: 20 for the customer key, 30 for names, 5 for the
# marital status and gender codes, 50 for every other text column.
RAW_WIDTHS = {
    "crm_cust_info": {
        "cst_key": 20, "cst_firstname": 30, "cst_lastname": 30,
        "cst_marital_status": 5, "cst_gndr": 5,
    },
    "crm_prd_info": {"prd_key": 50, "prd_nm": 50, "prd_line": 50},
    "crm_sales_details": {"sls_ord_num": 50, "sls_prd_key": 50},
    "erp_cust_az12": {"cid": 50, "gen": 50},
    "erp_loc_a101": {"cid": 50, "cntry": 50},
    "erp_px_cat_g1v2": {"id": 50, "cat": 50, "subcat": 50, "maintenance": 50},
}

# Every cleansed text column has room for 50 characters.
SILVER_WIDTHS = {t: {f.name: 50 for f in s.fields if f.dataType == _S} for t, s in SILVER.items()}

LAYERS = {"bronze": RAW, "silver": SILVER}
WIDTHS = {"bronze": RAW_WIDTHS, "silver": SILVER_WIDTHS}


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
