"""Fixed word lists used by type sniffing, role and target inference.

These values define the behaviour users expect from the analysis (which text
counts as missing, which tokens mean yes/no, which column names hint at a
target), so they are kept together and in their natural order.
"""

# Cell texts that a CSV reader treats as missing (compared exactly, no trimming).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Stripped, upper-cased values that make a text column a yes/no column.
BOOLEAN_TOKENS = ("TRUE", "FALSE", "YES", "NO", "0", "1", "T", "F", "Y", "N")

# Stripped, upper-cased values mapped to 1 and to 0 when a yes/no column is encoded.
TRUE_TOKENS = ("YES", "Y", "TRUE", "1")
FALSE_TOKENS = ("NO", "N", "FALSE", "0")

# Exact cell texts a CSV reader types as booleans.
CSV_BOOLEAN_LITERALS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Lower-cased name fragments that let a mostly-unique text column be an id.
ID_NAME_HINTS = ("id", "order", "code", "key", "uuid", "sku", "asin", "index")

# Name fragments (lower-cased, without _ - and spaces) that rule a column out as a target.
TARGET_EXCLUDE_HINTS = (
    "id", "order", "city", "state", "country", "postal", "zip", "code", "name",
    "address", "email", "phone", "sku", "asin", "index", "date", "time",
    "currency", "channel", "promotion", "unnamed",
)

# Name fragments that make a column a likely target (+0.40, once).
TARGET_NAME_HINTS = (
    "churn", "target", "label", "outcome", "converted", "conversion", "default",
    "fraud", "purchased", "clicked", "subscribed", "renewed", "revenue", "sales",
    "profit", "mrr", "arr", "ltv", "clv", "price", "amount", "value", "score",
    "rating", "satisfaction", "status", "result", "response", "flag",
    "indicator", "qty", "quantity",
)

# Lower-cased name fragments of columns that can price an effect.
REVENUE_NAME_HINTS = ("revenue", "sales", "price", "amount", "value", "mrr", "arr")

# English month abbreviations, for the "5 Mar 2024" date layout.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
