"""Schema definitions and validation for the nine source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from labeltrail.vocabulary import SCOPE_COLUMNS

ID = LongType()
TEXT_TYPE = StringType()
FLAG_TYPE = BooleanType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
AMOUNT_TYPE = DecimalType(18, 2)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "change_log": _table(
        id=ID,
        **dict.fromkeys(SCOPE_COLUMNS, TEXT_TYPE),
        label=TEXT_TYPE,
        event_type=TEXT_TYPE,
        actor=TEXT_TYPE,
        actor_type=TEXT_TYPE,
        created_at=TIMESTAMP_TYPE,
        _sdc_batched_at=TIMESTAMP_TYPE,
    ),
    "action_steps": _table(
        action_id=ID,
        request_id=ID,
        plastic_transaction_id=ID,
        balance_transaction_id=ID,
        balance_step_type=TEXT_TYPE,
        not_duplicate=IntegerType(),
    ),
    "direct_debits": _table(id=ID, balance_transaction_id=ID),
    "movements": _table(
        money_movement_id=ID,
        profile_id=ID,
        action_completed_at_timestamp=TIMESTAMP_TYPE,
        action_amount_gbp=AMOUNT_TYPE,
        product_type=TEXT_TYPE,
        action_type=TEXT_TYPE,
        source_currency=TEXT_TYPE,
        target_currency=TEXT_TYPE,
        is_duplicate_money_movement=FLAG_TYPE,
        is_successful_money_movement=FLAG_TYPE,
        aggregation_type=TEXT_TYPE,
    ),
    "case_subjects": _table(
        profile_id=ID,
        case_id_inv=ID,
        case_id_reporting=ID,
        is_externally_reported=FLAG_TYPE,
        subject_alert_type_enhanced=TEXT_TYPE,
        subject_alert_type_grouped=TEXT_TYPE,
        is_primary_alerted_profile=FLAG_TYPE,
        investigation_case_creation_date=DATE_TYPE,
        reporting_case_resolution_date=DATE_TYPE,
        external_report_date=DATE_TYPE,
    ),
    "case_base": _table(case_id_inv=ID, case_resolution_timestamp=TIMESTAMP_TYPE),
    "current_labels": _table(
        id=ID,
        **dict.fromkeys(SCOPE_COLUMNS, TEXT_TYPE),
        label=TEXT_TYPE,
        created_at=TIMESTAMP_TYPE,
        updated_at=TIMESTAMP_TYPE,
        _sdc_deleted_at=TIMESTAMP_TYPE,
    ),
    "case_bridge": _table(
        id=ID,
        label_id=ID,
        dd_case_id=ID,
        created_at=TIMESTAMP_TYPE,
        _sdc_extracted_at=TIMESTAMP_TYPE,
        _sdc_deleted_at=TIMESTAMP_TYPE,
    ),
    "incumbent_metric": _table(
        money_movement_id=ID,
        action_amount_gbp=AMOUNT_TYPE,
        action_completed_at_timestamp=TIMESTAMP_TYPE,
        included_in_90d_sar_vol_kri=FLAG_TYPE,
        subject_alert_type_enhanced=TEXT_TYPE,
    ),
}

# The entity key column of each table. Its values are not necessarily unique.
KEY_COLUMN_BY_TABLE = {table: schema.names[0] for table, schema in SCHEMAS.items()}


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column of ``table`` missing or mistyped in ``actual_schema``."""
    actual_types = {field.name.lower(): field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_type != field.dataType:
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{table}.{field.name} is {actual_type.simpleString()}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
