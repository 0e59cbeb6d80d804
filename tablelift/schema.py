"""Declared schemas for the application's tables and the input feeds that a migration applies."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablelift.errors import SchemaError

MODULES = "ir_module_module"
REGISTRY = "ir_model_data"
VIEWS = "ir_ui_view"
FIELDS = "ir_model_fields"
DEFAULTS = "ir_default"
GROUP_LINKS = "res_groups_implied_rel"
USERS = "res_users"
UNITS_OF_MEASURE = "uom_uom"
LEAVE_TYPES = "hr_leave_type"
CAMPAIGNS = "crm_tracking_campaign"
STAGED_RECORDS = "staged_records"
DEFAULT_CHANGES = "default_changes"
MODULE_DEPENDENCIES = "ir_module_module_dependency"
CUSTOM_VIEWS = "custom_views"
RELEASE_CHANGES = "release_changes"

# Tables holding module-provided views and site-specific custom views.
VIEW_TABLES = (VIEWS, CUSTOM_VIEWS)

# Valid types for a field definition.
FIELD_TYPES = (
    "char",
    "text",
    "selection",
    "boolean",
    "integer",
    "float",
    "date",
    "many2one",
    "many2many",
)

# Values of the registry's `model` column for views, field definitions and access groups.
VIEW_MODEL = "ir.ui.view"
FIELD_MODEL = "ir.model.fields"
GROUP_MODEL = "res.groups"

BIGINT = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    MODULES: _build_schema(
        id=BIGINT, name=TEXT, state=TEXT, latest_version=TEXT, write_date=TIMESTAMP_NTZ
    ),
    REGISTRY: _build_schema(
        id=BIGINT,
        module=TEXT,
        name=TEXT,
        model=TEXT,
        res_id=BIGINT,
        noupdate=BOOLEAN,
        write_date=TIMESTAMP_NTZ,
    ),
    VIEWS: _build_schema(
        id=BIGINT,
        name=TEXT,
        model=TEXT,
        inherit_id=BIGINT,
        active=BOOLEAN,
        arch_db=TEXT,
        write_date=TIMESTAMP_NTZ,
    ),
    FIELDS: _build_schema(id=BIGINT, model=TEXT, name=TEXT, ttype=TEXT, relation=TEXT),
    DEFAULTS: _build_schema(
        id=BIGINT,
        field_id=BIGINT,
        user_id=BIGINT,
        json_value=TEXT,
        write_date=TIMESTAMP_NTZ,
    ),
    GROUP_LINKS: _build_schema(gid=BIGINT, hid=BIGINT),
    USERS: _build_schema(
        id=BIGINT,
        login=TEXT,
        active=BOOLEAN,
        chatter_position=TEXT,
        signature=TEXT,
        write_date=TIMESTAMP_NTZ,
    ),
    UNITS_OF_MEASURE: _build_schema(
        id=BIGINT, name=TEXT, factor=DecimalType(18, 6), active=BOOLEAN
    ),
    LEAVE_TYPES: _build_schema(
        id=BIGINT, name=TEXT, request_unit=TEXT, validity_start=DateType()
    ),
    CAMPAIGNS: _build_schema(id=BIGINT, name=TEXT),
    STAGED_RECORDS: _build_schema(
        record_id=BIGINT,
        target_version=TEXT,
        module=TEXT,
        name=TEXT,
        model=TEXT,
        arch_db=TEXT,
        ref_module=TEXT,
        ref_name=TEXT,
    ),
    DEFAULT_CHANGES: _build_schema(
        change_id=BIGINT,
        changed_at=TIMESTAMP_NTZ,
        change_kind=TEXT,
        field_id=BIGINT,
        user_id=BIGINT,
        json_value=TEXT,
    ),
    MODULE_DEPENDENCIES: _build_schema(module_id=BIGINT, name=TEXT),
    CUSTOM_VIEWS: _build_schema(id=BIGINT, module=TEXT, model=TEXT, arch_db=TEXT),
    RELEASE_CHANGES: _build_schema(
        change_id=BIGINT, model=TEXT, name=TEXT, new_name=TEXT, new_ttype=TEXT
    ),
}

# Columns required by the built-in migration steps.
REQUIRED_COLUMNS = {
    MODULES: ("id", "name", "state"),
    REGISTRY: ("module", "name", "model", "res_id"),
    VIEWS: ("id", "arch_db"),
    FIELDS: ("id", "model", "name"),
    DEFAULTS: ("id", "field_id", "json_value"),
    GROUP_LINKS: ("gid", "hid"),
    USERS: ("chatter_position",),
    UNITS_OF_MEASURE: ("id", "name"),
    LEAVE_TYPES: ("request_unit",),
}

# Tables in which every declared column is required.
_ALL_COLUMNS_REQUIRED = (
    STAGED_RECORDS,
    DEFAULT_CHANGES,
    MODULE_DEPENDENCIES,
    CUSTOM_VIEWS,
    RELEASE_CHANGES,
)

# Stored types that can be read losslessly as each declared type.
_COMPATIBLE_TYPES = {
    BIGINT: (ByteType(), ShortType(), IntegerType()),
    TIMESTAMP_NTZ: (TimestampType(),),
}


def table_of(model: str) -> str:
    """Return the name of the table that stores a model's records."""
    return model.replace(".", "_")


def resolve_read_schema(table: str, stored_schema: StructType) -> StructType:
    """Return a table's read schema, using declared types where compatible, else stored types.

    Raises `SchemaError` listing every required column that is missing or has an incompatible type.
    """
    declared_types = {field.name: field.dataType for field in SCHEMAS.get(table, [])}
    read_types = {}
    for field in stored_schema:
        expected = declared_types.get(field.name)
        is_compatible = field.dataType in _COMPATIBLE_TYPES.get(expected, ())
        read_types[field.name] = expected if is_compatible else field.dataType

    errors = []
    for name in (
        declared_types
        if table in _ALL_COLUMNS_REQUIRED
        else REQUIRED_COLUMNS.get(table, ())
    ):
        if name not in read_types:
            errors.append(f"{table}.{name} is missing")
        elif read_types[name] != declared_types[name]:
            actual = read_types[name].simpleString()
            expected = declared_types[name].simpleString()
            errors.append(f"{table}.{name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))
    return _build_schema(**read_types)
