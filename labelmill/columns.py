"""Column names for the three label fields, in CSV files and in tables."""

CSV_KEY = "ImageID"
CSV_COLUMNS = (CSV_KEY, "LabelName", "Confidence")
LABEL_COLUMNS = ("image_id", "label_name", "confidence")

CSV_NAME_BY_COLUMN = dict(zip(LABEL_COLUMNS, CSV_COLUMNS))
