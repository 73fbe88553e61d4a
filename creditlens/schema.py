"""Column names, domains and constants of the loan-application data model.

Every credit-specific constant of the library lives here so that operators can
stay generic and take column names and value lists as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw attributes of an application, in the order of the CSV exports.
RAW_COLUMNS = [
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_status",
    "loan_percent_income",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
]

RAW_TYPES = {
    "person_age": T.IntegerType(),
    "person_income": T.DoubleType(),
    "person_home_ownership": T.StringType(),
    "person_emp_length": T.DoubleType(),
    "loan_intent": T.StringType(),
    "loan_grade": T.StringType(),
    "loan_amnt": T.DoubleType(),
    "loan_int_rate": T.DoubleType(),
    "loan_status": T.IntegerType(),
    "loan_percent_income": T.DoubleType(),
    "cb_person_default_on_file": T.StringType(),
    "cb_person_cred_hist_length": T.IntegerType(),
}

RAW_SCHEMA = T.StructType([T.StructField(c, RAW_TYPES[c], True) for c in RAW_COLUMNS])

# Full schema of the delivered application table.
APPLICATION_SCHEMA = T.StructType(
    [
        T.StructField("application_id", T.LongType(), True),
        T.StructField("applicant_id", T.LongType(), True),
        T.StructField("application_date", T.DateType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("branch_region", T.StringType(), True),
    ]
    + list(RAW_SCHEMA.fields)
    + [T.StructField("notes", T.StringType(), True)]
)

NUMERIC_RAW_COLUMNS = [c for c in RAW_COLUMNS if not isinstance(RAW_TYPES[c], T.StringType)]
TEXT_RAW_COLUMNS = [c for c in RAW_COLUMNS if isinstance(RAW_TYPES[c], T.StringType)]

# Profiles that define the customer and loan dimensions.
CUSTOMER_ATTRS = [
    "person_age",
    "person_income",
    "person_home_ownership",
    "person_emp_length",
    "cb_person_default_on_file",
    "cb_person_cred_hist_length",
]
LOAN_ATTRS = [
    "loan_intent",
    "loan_grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "loan_status",
]
# Warehouse names of the two credit-bureau columns in the customer dimension.
CUSTOMER_RENAMES = {
    "cb_person_default_on_file": "prior_default",
    "cb_person_cred_hist_length": "credit_history_years",
}
FACT_MEASURES = ["loan_status", "loan_amnt", "loan_int_rate", "loan_percent_income"]

# Documented value lists of the category columns.
HOME_OWNERSHIP_VALUES = ["RENT", "MORTGAGE", "OWN", "OTHER"]
INTENT_VALUES = ["EDUCATION", "MEDICAL", "VENTURE", "PERSONAL", "HOMEIMPROVEMENT", "DEBTCONSOLIDATION"]
GRADE_VALUES = ["A", "B", "C", "D", "E", "F", "G"]
PRIOR_DEFAULT_VALUES = ["Y", "N"]
CATEGORY_DOMAINS = {
    "person_home_ownership": HOME_OWNERSHIP_VALUES,
    "loan_intent": INTENT_VALUES,
    "loan_grade": GRADE_VALUES,
    "cb_person_default_on_file": PRIOR_DEFAULT_VALUES,
}
CATEGORY_COLUMNS = list(CATEGORY_DOMAINS)

# Reporting bands: lower edges are inclusive; the first band is open below and
# the last open above.
AGE_BAND_EDGES = [25, 35, 45, 55]
AGE_BAND_LABELS = ["18-24", "25-34", "35-44", "45-54", "55+"]
INCOME_BAND_EDGES = [30000, 50000, 70000, 100000]
INCOME_BAND_LABELS = ["< 30k", "30k-50k", "50k-70k", "70k-100k", "100k+"]
UNEMPLOYMENT_BAND_EDGES = [4, 6, 8]
UNEMPLOYMENT_BAND_LABELS = ["< 4", "4-6", "6-8", "8+"]

# Numeric columns audited for outliers.
AUDIT_NUMERIC_COLUMNS = [
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
]
ZSCORE_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5

# Catalog domains of the numeric columns, inclusive (minimum, maximum).
CATALOG_RANGES = {
    "person_age": (18, 100),
    "person_income": (0, 10_000_000),
    "person_emp_length": (0, 65),
    "cb_person_cred_hist_length": (0, 50),
    "loan_amnt": (0, 100_000),
    "loan_int_rate": (0, 30),
    "loan_percent_income": (0, 1),
}
LOAN_STATUS_VALUES = [0, 1]

# Bounds used when capping out-of-domain values (the catalog ranges).
CAP_BOUNDS = {c: CATALOG_RANGES[c] for c in AUDIT_NUMERIC_COLUMNS}

# The model's eighteen features, in vector order.
FEATURE_NAMES = [
    "person_age",
    "person_income",
    "person_emp_length",
    "cb_person_cred_hist_length",
    "prior_default",
    "home_mortgage",
    "home_own",
    "home_rent",
    "intent_education",
    "intent_medical",
    "intent_venture",
    "intent_personal",
    "intent_homeimprovement",
    "intent_debtconsolidation",
    "grade",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
]

# The model features that each attribute of an application is encoded in.
ATTRIBUTE_FEATURES = {
    "person_age": ["person_age"],
    "person_income": ["person_income"],
    "person_emp_length": ["person_emp_length"],
    "cb_person_cred_hist_length": ["cb_person_cred_hist_length"],
    "cb_person_default_on_file": ["prior_default"],
    "person_home_ownership": ["home_mortgage", "home_own", "home_rent"],
    "loan_intent": [f for f in FEATURE_NAMES if f.startswith("intent_")],
    "loan_grade": ["grade"],
    "loan_amnt": ["loan_amnt"],
    "loan_int_rate": ["loan_int_rate"],
    "loan_percent_income": ["loan_percent_income"],
}

# Repeatable train/held-out split: MD5 of '<seed>:<application_id>'.
SPLIT_SEED = 42
TRAIN_PERCENT = 70
MAX_ITER = 10

# Underwriting decisions.
FINAL_DECISIONS = ["APPROVED", "DECLINED"]
