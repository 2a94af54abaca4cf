"""Column names shared by the tables that the library reads and writes."""

PROFILE_ID = "profile_id"
IDENTITY_KEYS = (PROFILE_ID, "alt_id")

# Composite key: the same segment id often appears under both a v4 and a v5 parent name.
SEGMENT = ("ps_name", "segment_id")

SEGMENT_ATTRIBUTES = (
    "ps_name",
    "ps_population",
    "v5_flag",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
)

CATALOG_COLUMNS = (
    "ps_id",
    "ps_name",
    "ps_population",
    "root_folder",
    "v5_flag",
    "folder_id",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
    "realtime",
    "rule",
)

# Every metric M is reported in the columns M_uniques, M_total and M_average.
KPI_PARTS = ("uniques", "total", "average")
