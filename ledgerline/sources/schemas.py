"""Declared schemas of the raw landing tables. Every column is nullable."""

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


RAW_TRADES = T.StructType(
    _strings(
        "trade_id",
        "user_id",
        "token_id",
        "side",
        "price_usd",
        "quantity",
        "status",
        "trade_created_time",
        "trade_updated_time",
    )
)

RAW_P2P_TRANSFERS = T.StructType(
    _strings("transfer_id", "sender_id", "receiver_id", "token_id", "amount", "status")
    + [
        T.StructField("transfer_created_time", T.TimestampNTZType(), True),
        T.StructField("transfer_updated_time", T.TimestampNTZType(), True),
    ]
)

RAW_USERS = T.StructType(_strings("user_id", "region", "signup_date"))

RAW_TOKENS = T.StructType(_strings("token_id", "token_name", "category"))

# Each load of trades or transfers shares the schema of the first load.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_trades": RAW_TRADES,
    "raw_trades_next": RAW_TRADES,
    "raw_p2p_transfers": RAW_P2P_TRANSFERS,
    "raw_p2p_transfers_next": RAW_P2P_TRANSFERS,
    "raw_users": RAW_USERS,
    "raw_tokens": RAW_TOKENS,
}
