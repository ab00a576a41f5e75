"""Fixed vocabularies and default parameters of the reports."""

from __future__ import annotations

# Assessment types by their numeric code, in report column order: (code, title, column name).
ASSESSMENT_TYPES = (
    (1, "Comprehensive assessment", "comprehensive_assessment"),
    (2, "Continuous Assessment", "continuous_assessment"),
    (3, "End of Term", "end_of_term"),
    (4, "End of Unit", "end_of_unit"),
    (5, "Projects", "projects"),
    (6, "Summative assessment", "summative_assessment"),
)
TYPE_COLUMNS = tuple(name for _, _, name in ASSESSMENT_TYPES)

# Subjects taught per education level, keyed by the level's short name; other levels have no target.
SUBJECTS_PER_LEVEL = (
    ("PPR", 0),
    ("PR", 9),
    ("OL", 20),
    ("AL", 11),
    ("TVET", 25),
    ("TVETF", 25),
)
# Each subject is expected to produce this many submissions per class and term.
SUBMISSIONS_PER_SUBJECT = 2

# Levels of the place tree from the root down.
PLACE_LEVELS = ("PROVINCE", "DISTRICT", "SECTOR", "CELL", "VILLAGE")

# Registration coverage bands: right-closed intervals (low, high] with their labels, in order.
COVERAGE_BANDS = (
    (-0.01, 0.1, "below 10%"),
    (0.1, 0.3, "11%-30%"),
    (0.3, 0.5, "31%-50%"),
    (0.5, 0.7, "51%-70%"),
    (0.7, 100.0, "above 70%"),
)

# Cell texts that mean "no value" in the headcount workbooks (compared after trimming, any case).
NULL_TOKENS = ("", "null", "na", "n/a", "nan")

DEFAULT_TERM = "Term 1/2022/23"
DEFAULT_TERMS = ("Term 1/2022/23", "Term 2/2022/23")
DEFAULT_TERM_PAIR = ("Term 1/2022/23", "Term 2/2022/23")

# Workbooks as they arrive: book name (or glob), sheet, and header names in column order.
SCHOOL_HEADCOUNT_BOOKS = "school_headcount_*.xlsx"
SCHOOL_HEADCOUNT_SHEET = "Teachers per school"
SCHOOL_HEADCOUNT_HEADER = ("school_code", "school_name", "numberofstaff")
DISTRICT_HEADCOUNT_BOOK = "district_headcount.xlsx"
DISTRICT_HEADCOUNT_SHEET = "District totals"
DISTRICT_HEADCOUNT_HEADER = ("District_code", "Number of teachers")
CONTACTS_BOOK = "inspector_contacts.xlsx"
CONTACTS_SHEET = "Sheet1"
CONTACTS_HEADER = ("District", "EMAIL ADRRESS")

# District value under which reports file rows that have no district.
UNASSIGNED_DISTRICT = "_unassigned"

# Logical report names used in file names and in the dispatch manifest.
DISTRICT_REPORTS = ("school_registration", "registration_bands", "level_completion", "school_completion")

# Subject line and message of a dispatch; {date} is the run date as yyyy-MM-dd.
DISPATCH_SUBJECT = "School reports for your district, {date}"
DISPATCH_BODY = (
    "The attached tables show where your district stands on account registration and on assessment marks. "
    "Schools at the top of a table need a visit first. All figures were computed on {date}."
)
