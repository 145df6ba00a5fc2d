"""Column names and schemas for the detection tables."""

LOCATION = "geographical_location_oid"
LOCATION_NAME = "geographical_location"
CAMERA = "video_camera_oid"
DETECTION = "detection_oid"
ITEM = "item_name"
TIME = "timestamp_detected"

DELIVERY = "delivery_oid"
BATCH = "batch_no"
RECEIVED = "timestamp_received"

UPDATE = "update_oid"
EFFECTIVE = "timestamp_effective"
REMOVED = "is_removed"

REGISTERED_CAMERA = "camera_oid"
CAMERA_NAME = "camera_name"

COUNT = "detection_count"
ROWS = "row_count"
RANK = "item_rank"
DATE = "report_date"

NODE = "node"
SOURCE = "source"
TARGET = "target"
WEIGHT = "weight"

PAIR = (LOCATION, ITEM)
DETECTION_COLUMNS = (LOCATION, CAMERA, DETECTION, ITEM, TIME)

# Deduplication keeps the first row per detection id, in ascending order of these columns.
DEDUP_ORDER = (TIME, LOCATION, ITEM, CAMERA)

MAX_ITEM_LENGTH = 5000

DETECTION_SCHEMA = f"{LOCATION} bigint, {CAMERA} bigint, {DETECTION} bigint, {ITEM} string, {TIME} bigint"
INBOX_SCHEMA = f"{DELIVERY} bigint, {BATCH} int, {RECEIVED} bigint, {DETECTION_SCHEMA}"
