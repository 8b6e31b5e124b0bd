"""Column names and fixed labels of the check log."""

from __future__ import annotations

# The outcome label that marks a compliant check; anything else, null
# included, is a violation.  Matching is exact: case and spaces count.
COMPLIANT = "Compliant"

# The outcome labels the dashboard names: the compliant label and the five
# named violation types.  Other labels form an open set of violations.
NAMED_OUTCOMES = ("Compliant", "No Helmet", "No Vest", "No Gloves", "No Goggles", "Other")

# Analysis modes: which checks count as relevant.
VIOLATION = "violation"
COMPLIANCE = "compliance"
MODES = (VIOLATION, COMPLIANCE)

# The six filterable dimensions, in dashboard order.
DIMENSIONS = ("employee_name", "shift", "factory", "department", "camera", "violation_type")

# Columns every check log must carry besides its time stamp.
REQUIRED_COLUMNS = ("check_ts",) + DIMENSIONS

# The landed log, in table order.
LOG_COLUMNS = (
    "check_id",
    "check_ts",
    "employee_name",
    "shift",
    "factory",
    "department",
    "camera",
    "violation_type",
    "source_file",
    "loaded_at",
)

# Header names of uploaded check files and the log column each one feeds.
FILE_HEADER = {
    "Date": "check_date",
    "Employee_Name": "employee_name",
    "Shift": "shift",
    "Factory": "factory",
    "Department": "department",
    "Camera": "camera",
    "Violation_Type": "violation_type",
}

# Field values that uploaded files use for a missing value.
NULL_TOKENS = ("", "NA", "N/A", "null", "None", "nan")

# Zone bins, closed on the right: (upper edge, label) in rising rate order.
VIOLATION_ZONES = ((30.0, "Green Zone"), (50.0, "Yellow Zone"), (100.0, "Red Zone"))
COMPLIANCE_ZONES = ((50.0, "Red Zone"), (80.0, "Yellow Zone"), (100.0, "Green Zone"))

# Targets: per unit and for the whole log, in percent.
UNIT_TARGETS = {VIOLATION: 30.0, COMPLIANCE: 70.0}
OVERALL_TARGETS = {VIOLATION: 10.0, COMPLIANCE: 90.0}

# Risk-radar threshold in percent.
RISK_THRESHOLD = 80.0

# The fixed previous-period rate that the growth tracker compares with.
BASELINE_RATE = 5.0
