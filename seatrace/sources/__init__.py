"""Sources and sinks: stored tables, raw text trees, CSV/JSON exports, stores."""

from seatrace.sources.files import (read_merged_csv, read_series_csv, write_csv,
                                    write_id_list, write_json_records)
from seatrace.sources.tables import (read_fleet_activity, read_fleet_lists, read_log,
                                     read_price_quotes, read_table)
from seatrace.sources.text import read_id_list, read_raw_log, with_path_date

__all__ = [
    "read_fleet_activity", "read_fleet_lists", "read_id_list", "read_log",
    "read_merged_csv", "read_price_quotes", "read_raw_log",
    "read_series_csv", "read_table", "with_path_date", "write_csv", "write_id_list",
    "write_json_records",
]
