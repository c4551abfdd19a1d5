"""Column names and reserved values shared by all tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Maps each order line column to the CSV header required in an export.
REQUIRED_HEADERS = {
    "customer_id": "MÃ KHÁCH HÀNG",
    "employee_id": "MÃ NHÂN VIÊN",
    "route_id": "TUYẾN BÁN HÀNG",
    "province": "TỈNH/TP CỦA KHÁCH HÀNG",
    "district": "QUẬN/HUYỆN CỦA KHÁCH HÀNG",
    "order_date": "NGÀY TẠO ĐƠN ĐẶT",
    "order_id": "MÃ ĐƠN ĐẶT HÀNG",
    "product_code": "MÃ SẢN PHẨM ĐƠN ĐẶT",
    "product_name": "TÊN SẢN PHẨM ĐƠN ĐẶT",
    "product_type": "LOẠI SẢN PHẨM",
    "unit": "ĐƠN VỊ TÍNH ĐƠN ĐẶT",
    "quantity": "SỐ LƯỢNG ĐƠN ĐẶT",
    "declared_skus": "SỐ LƯỢNG SKUS ĐƠN ĐẶT",
}
LINE_FIELDS = tuple(REQUIRED_HEADERS)
TEXT_FIELDS = (
    "customer_id",
    "employee_id",
    "route_id",
    "product_code",
    "product_type",
    "unit",
)

ORDER_KEY = ("order_id", "customer_id", "employee_id", "route_id", "order_date")
ORDER_VALUES = (
    "products",
    "quantities",
    "units",
    "declared_skus",
    "num_skus",
    "total_qty",
)
# A customer's orders are sorted by date; the other columns are deterministic tie-breakers for same-day orders.
ORDER_SORT = ("order_date", "order_id", "employee_id", "route_id")
MEASURES = ("num_skus", "total_qty")

HISTORY_INPUTS = (
    "hist_products",
    "hist_quantities",
    "hist_total_qty",
    "hist_num_skus",
    "hist_days_between",
)
TARGETS = (
    "target_products",
    "target_quantities",
    "target_total_qty",
    "target_num_skus",
    "days_until_next",
)
# Maps each numeric prediction column to its target column.
PREDICTION_TO_TARGET = {
    "pred_num_skus": "target_num_skus",
    "pred_total_qty": "target_total_qty",
    "pred_days": "days_until_next",
}

# Number of products a model returns in ``top_products``.
TOP_PRODUCTS = 10

TRAIN, VAL, TEST = "train", "val", "test"

UNKNOWN = "UNKNOWN"
PAD_CODE, PAD_NO = "<PAD>", 0
UNLISTED_CODE, UNLISTED_NO = "<UNK>", 1


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns that a job requires."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists every missing column."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{description} lack required columns: {', '.join(missing)}"
        )


def with_split_key(df: DataFrame, *key_columns: str) -> list[str]:
    """Return the key columns, with ``split`` prepended if the DataFrame has that column."""
    return ["split", *key_columns] if "split" in df.columns else list(key_columns)
