"""transitlake: Spark jobs that clean, load and report on public-transit delay logs.

Raw subway, streetcar and bus extracts (CSV and workbook sheets whose headers differ
from file to file) are reconciled into one standard schema, enriched with cause-code
descriptions, checked against the fact table's load constraints and appended to a
partitioned Parquet fact table.  Reports (top stations, daily and monthly counts,
rush-hour and cause statistics) run as DataFrame plans over that table.
"""

__all__ = ["schema"]
