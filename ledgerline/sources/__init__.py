"""Raw table readers, the versioned table store and keyed incremental loading."""

from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.sources.raw import publish_view, read_raw
from ledgerline.sources.incremental import latest_per_key, since_high_water_mark, upsert
from ledgerline.sources.store import TableStore, read_table, shared_folder, write_table

__all__ = [
    "RAW_SCHEMAS",
    "publish_view",
    "read_raw",
    "latest_per_key",
    "since_high_water_mark",
    "upsert",
    "TableStore",
    "read_table",
    "shared_folder",
    "write_table",
]
