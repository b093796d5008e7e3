"""The two record models: expense claims and the summer camp.

Widths, required columns, keys and references are those the original table definitions declare.
Key columns are ``bigint`` so that ids scale. Camp tables that only hold lookup values (roles,
buildings, classes, payment and consent types, ...) are declared too, so ``create_table`` can build
an empty store for them, but the stored camp feed carries the eight tables in ``CAMP_FEED``.
"""

from __future__ import annotations

from pyspark.sql import types as T

from ledgerlake.sources.specs import Col, ForeignKey, Model, TableSpec

LONG = T.LongType()
INT = T.IntegerType()
SHORT = T.ShortType()
BOOL = T.BooleanType()
STR = T.StringType()
MONEY = T.DecimalType(20, 2)
MONEY_SUM = T.DecimalType(30, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()

# GUID text, 8-4-4-4-12 hex digits in either letter case.
GUID_PATTERN = r"[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
# Time of day as H:MM:SS or HH:MM:SS, hour 0-23.
TIME_OF_DAY_PATTERN = r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
# A camp year stored as four digits; trailing blanks are padding.
YEAR_PATTERN = r"[0-9]{4} *"


def _audit() -> tuple[Col, Col]:
    return (Col("created_date", TS, False), Col("updated_date", TS, False))


# ---------------------------------------------------------------- expense model

EMPLOYEE = TableSpec(
    "employee",
    (
        Col("employee_id", LONG, False),
        Col("first_name", STR, False, max_len=50),
        Col("last_name", STR, False, max_len=50),
        Col("email_address", STR, False, max_len=30),
        Col("is_active_flag", BOOL, False),
        Col("cost_center", INT, False),
        Col("employee_given_budget", MONEY, False),
        Col("manager_id", LONG),
    ),
    primary_key=("employee_id",),
    level=0,
    generated_key="employee_id",
    notes="manager_id is not a declared reference",
)

EXPENSE = TableSpec(
    "expense",
    (
        Col("expense_id", LONG, False),
        Col("is_deleted_flag", BOOL),
        Col("expense_category", STR, False, max_len=20),
        Col("attendees_count", INT, False),
        Col("expense_amount", MONEY, False),
        Col("expense_currency", STR, False, max_len=10),
        Col("receipt_attach", BOOL, False),
        Col("transaction_date", TS, False),
    ),
    primary_key=("expense_id",),
    level=0,
    generated_key="expense_id",
)

EXPENSE_EXCEPTION = TableSpec(
    "expense_exception",
    (
        Col("exception_code", STR, False, max_len=50),
        Col("exception_message", STR, False, max_len=100),
        Col("severity_level", STR, False, max_len=20),
        Col("expense_id", LONG),
    ),
    foreign_keys=(ForeignKey(("expense_id",), "expense", ("expense_id",)),),
    level=1,
    notes="no key",
)

REPORT = TableSpec(
    "report",
    (
        Col("report_id", LONG, False),
        Col("report_name", STR, False, max_len=60),
        Col("report_purpose", STR, False, max_len=60),
        Col("employee_id", LONG),
        Col("creation_date", TS, False),
        Col("paid_date", TS),
        Col("approve_date", TS),
        Col("exception_count", INT),
        Col("is_receipt_attach", BOOL),
        Col("is_receipt_required", BOOL, False),
        Col("approve_by", STR, max_len=50),
        Col("employee_amount_reimbursement", MONEY),
        Col("expense_id", LONG),
    ),
    primary_key=("report_id",),
    foreign_keys=(
        ForeignKey(("employee_id",), "employee", ("employee_id",)),
        ForeignKey(("expense_id",), "expense", ("expense_id",)),
    ),
    level=1,
    generated_key="report_id",
)

EXPENSE_MODEL = Model("expense", (EMPLOYEE, EXPENSE, EXPENSE_EXCEPTION, REPORT))

# ---------------------------------------------------------------- camp model

ROLES = TableSpec(
    "roles",
    (Col("role_id", LONG, False), Col("role_name", STR, False, max_len=40), Col("is_active", BOOL, False),
     *_audit()),
    primary_key=("role_id",), level=0,
)

CAMP_USER = TableSpec(
    "camp_user",
    (
        Col("user_id", LONG, False),
        Col("pwd", STR, False, max_len=30),
        Col("uid", STR, False, pattern=GUID_PATTERN),
        Col("first_name", STR, False, max_len=40),
        Col("last_name", STR, False, max_len=40),
        Col("is_active", BOOL, False),
        *_audit(),
    ),
    primary_key=("user_id",), level=0,
)

MAP_USER_ROLE = TableSpec(
    "map_user_role",
    (Col("user_id", LONG), Col("role_id", LONG), Col("created_date", TS, False)),
    foreign_keys=(ForeignKey(("user_id",), "camp_user", ("user_id",)),
                  ForeignKey(("role_id",), "roles", ("role_id",))),
    level=1,
)

PARENT = TableSpec(
    "parent",
    (Col("parent_id", LONG, False), Col("emergency_phone_number", STR, False, max_len=40), *_audit()),
    primary_key=("parent_id",),
    foreign_keys=(ForeignKey(("parent_id",), "camp_user", ("user_id",)),),
    level=1,
)

# Parents are camp users; the feed carries no separate parent table, so the parent references
# point at camp_user.
STUDENT = TableSpec(
    "student",
    (
        Col("student_id", LONG, False),
        Col("date_of_birth", DATE, False),
        Col("primary_parent_id", LONG, False),
        Col("secondary_parent_id", LONG),
        *_audit(),
    ),
    primary_key=("student_id",),
    foreign_keys=(
        ForeignKey(("student_id",), "camp_user", ("user_id",)),
        ForeignKey(("primary_parent_id",), "camp_user", ("user_id",)),
        ForeignKey(("secondary_parent_id",), "camp_user", ("user_id",)),
    ),
    level=1,
)

STAFF = TableSpec(
    "staff",
    (
        Col("staff_id", LONG, False),
        Col("phone", STR, False, max_len=40),
        Col("start_date", DATE, False),
        Col("end_date", DATE),
        *_audit(),
    ),
    primary_key=("staff_id",),
    foreign_keys=(ForeignKey(("staff_id",), "camp_user", ("user_id",)),),
    level=1,
)

BUILDING = TableSpec(
    "building",
    (Col("building_id", LONG, False), Col("building_name", STR, False, max_len=40),
     Col("latitude", STR, False, max_len=40), Col("longitude", STR, False, max_len=40),
     Col("is_active", BOOL, False), *_audit()),
    primary_key=("building_id",), level=0,
)

ROOM = TableSpec(
    "room",
    (
        Col("room_id", LONG, False),
        Col("room_name", STR, False, max_len=40),
        Col("phone", STR, max_len=40),
        Col("building_id", LONG),
        Col("is_active", BOOL, False),
        *_audit(),
    ),
    primary_key=("room_id",),
    foreign_keys=(ForeignKey(("building_id",), "building", ("building_id",)),),
    level=1,
)

CLASS = TableSpec(
    "camp_class",
    (Col("class_id", LONG, False), Col("class_name", STR, False, max_len=40), Col("is_active", BOOL, False),
     *_audit()),
    primary_key=("class_id",), level=0,
)

PAYMENT_STATUS = TableSpec(
    "payment_status",
    (Col("payment_status_id", SHORT, False, value_range=(0, 255)), Col("payment_status", STR, False, max_len=40),
     Col("is_active", BOOL, False), *_audit()),
    primary_key=("payment_status_id",), level=0,
)

# The consent types that students of a class need.
CLASS_PERMISSION = TableSpec(
    "class_permission",
    (Col("class_id", LONG), Col("permission_type_id", INT)),
    foreign_keys=(ForeignKey(("class_id",), "camp_class", ("class_id",)),
                  ForeignKey(("permission_type_id",), "permission_type", ("permission_type_id",))),
    level=1,
)

# Session times arrive as text; the load converts them to a time of day.
SCHEDULE = TableSpec(
    "schedule",
    (
        Col("schedule_id", LONG, False),
        Col("class_id", LONG),
        Col("room_id", LONG),
        Col("staff_id", LONG),
        Col("class_date", DATE, False),
        Col("start_time", STR, False, pattern=TIME_OF_DAY_PATTERN),
        Col("end_time", STR, False, pattern=TIME_OF_DAY_PATTERN),
        Col("is_active", BOOL, False),
        *_audit(),
    ),
    primary_key=("schedule_id",),
    unique=(("class_id", "class_date", "start_time"),),
    foreign_keys=(
        ForeignKey(("class_id",), "camp_class", ("class_id",)),
        ForeignKey(("room_id",), "room", ("room_id",)),
        ForeignKey(("staff_id",), "staff", ("staff_id",)),
    ),
    level=2,
)

STUDENT_SCHEDULE = TableSpec(
    "student_schedule",
    (Col("student_id", LONG, False), Col("schedule_id", LONG, False)),
    primary_key=("student_id", "schedule_id"),
    foreign_keys=(
        ForeignKey(("student_id",), "student", ("student_id",)),
        ForeignKey(("schedule_id",), "schedule", ("schedule_id",)),
    ),
    level=3,
)

# camp_year is a CHAR(4) year; payment_status_id a TINYINT (0-255).
STUDENT_PAYMENT = TableSpec(
    "student_payment",
    (
        Col("student_id", LONG, False),
        Col("payment_status_id", SHORT, False, value_range=(0, 255)),
        Col("payment_date", DATE),
        Col("payment_due_date", DATE, False),
        Col("camp_year", STR, False, max_len=4, pattern=YEAR_PATTERN),
        *_audit(),
    ),
    primary_key=("student_id", "payment_status_id", "camp_year"),
    foreign_keys=(ForeignKey(("student_id",), "student", ("student_id",)),
                  ForeignKey(("payment_status_id",), "payment_status", ("payment_status_id",))),
    level=3,
)

PERMISSION_TYPE = TableSpec(
    "permission_type",
    (Col("permission_type_id", INT, False), Col("permission_type", STR, False, max_len=40),
     Col("permission_type_desc", STR, False, max_len=255), Col("is_active", BOOL, False), *_audit()),
    primary_key=("permission_type_id",), level=0,
)

RELEASE_TYPE = TableSpec(
    "release_type",
    (Col("release_type_id", INT, False), Col("release_type", STR, False, max_len=40),
     Col("release_type_desc", STR, False, max_len=255), Col("is_active", BOOL, False), *_audit()),
    primary_key=("release_type_id",), level=0,
)

STUDENT_PERMISSION = TableSpec(
    "student_permission",
    (
        Col("student_id", LONG, False),
        Col("permission_type_id", INT, False),
        Col("permission_start_date", DATE, False),
        Col("permission_end_date", DATE),
        *_audit(),
    ),
    primary_key=("student_id", "permission_type_id", "permission_start_date"),
    foreign_keys=(ForeignKey(("student_id",), "student", ("student_id",)),
                  ForeignKey(("permission_type_id",), "permission_type", ("permission_type_id",))),
    level=3,
)

STUDENT_RELEASE = TableSpec(
    "student_release",
    (Col("student_id", LONG, False), Col("release_type_id", INT, False), Col("release_start_date", DATE, False),
     Col("release_end_date", DATE), *_audit()),
    primary_key=("student_id", "release_type_id", "release_start_date"),
    foreign_keys=(ForeignKey(("student_id",), "student", ("student_id",)),
                  ForeignKey(("release_type_id",), "release_type", ("release_type_id",))),
    level=3,
)

NOTIFICATIONS = TableSpec(
    "notifications",
    (Col("notification_id", LONG, False), Col("schedule_id", LONG, False), Col("notify_status", BOOL, False),
     Col("created_date", TS, False)),
    primary_key=("notification_id",),
    foreign_keys=(ForeignKey(("schedule_id",), "schedule", ("schedule_id",)),),
    level=3,
    generated_key="notification_id",
)

ROLE_AUTHORIZATION = TableSpec(
    "role_authorization",
    (Col("role_id", LONG, False), Col("object_name", STR, False, max_len=255), Col("is_active", BOOL, False),
     *_audit()),
    primary_key=("role_id", "object_name"),
    foreign_keys=(ForeignKey(("role_id",), "roles", ("role_id",)),),
    level=1,
)

# The eight camp tables of the stored feed, in load order: users and rooms, then students and staff,
# then sessions, then the three student tables.
CAMP_FEED = Model(
    "camp",
    (CAMP_USER, ROOM, STUDENT, STAFF, SCHEDULE, STUDENT_SCHEDULE, STUDENT_PAYMENT, STUDENT_PERMISSION),
)

CAMP_MODEL = Model(
    "camp_full",
    (ROLES, CAMP_USER, MAP_USER_ROLE, PARENT, STUDENT, STAFF, BUILDING, ROOM, CLASS, PAYMENT_STATUS,
     STUDENT_PAYMENT, PERMISSION_TYPE, CLASS_PERMISSION, RELEASE_TYPE, STUDENT_PERMISSION, STUDENT_RELEASE, SCHEDULE,
     STUDENT_SCHEDULE, NOTIFICATIONS, ROLE_AUTHORIZATION),
)

ALL_SPECS = {t.name: t for t in (*EXPENSE_MODEL.tables, *CAMP_MODEL.tables)}
