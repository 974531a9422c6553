"""Readers for input tables: ``<name>.parquet`` or ``<name>.csv`` files or directories."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightbook import schemas
from nightbook.cluster import run_concurrently
from nightbook.sources.binding import bind_by_name, bind_by_position
from nightbook.sources.csv_files import scan_csv_text
from nightbook.sources.files import StoragePath
from nightbook.sources.parquet import scan_parquet

DIMENSIONS = ("channels", "statuses", "room_types")

_SCHEMAS = {
    "channels": schemas.CHANNELS,
    "statuses": schemas.STATUSES,
    "room_types": schemas.ROOM_TYPES,
    "extract_lines": schemas.EXTRACT_LINES,
    "scoring_requests": schemas.SCORING_REQUESTS,
    "model_versions": schemas.MODEL_VERSIONS,
}

# Maps the headers of the hotel system's CSV export to canonical column names.
SOURCE_COLUMN_MAPPING = {
    "ID_Reserva": "booking_id",
    "h_res_fec_ok": "booked_on",
    "h_fec_lld_ok": "arrival",
    "h_fec_sda_ok": "departure",
    "h_num_per": "guests",
    "h_num_adu": "adults",
    "h_num_men": "children",
    "h_num_noc": "nights",
    "h_tot_hab": "rooms",
    "ID_Tipo_Habitacion": "room_type_id",
    "ID_canal": "channel_id",
    "h_tfa_total": "amount",
    "ID_Pais_Origen": "country_id",
    "ID_Paquete": "package_id",
    "ID_Agencia": "agency_id",
    "ID_estatus_reservaciones": "status_id",
    "aa_h_num_per": "alt_guests",
    "aa_h_num_adu": "alt_adults",
    "aa_h_num_men": "alt_children",
    "aa_h_num_noc": "alt_nights",
    "aa_h_tot_hab": "alt_rooms",
    "aa_h_tfa_total": "alt_amount",
    "Cliente_Disp": "guest_slots",
    "aa_Cliente_Disp": "alt_guest_slots",
    "Fecha_hoy": "extracted_on",
    "h_fec_reg_ok": "registered_on",
    "h_fec_reg_okt": "registered_at",
    "h_res_fec_okt": "booked_at",
    "h_fec_lld_okt": "arrival_at",
    "h_fec_sda_okt": "departure_at",
    "h_ult_cam_fec_ok": "changed_on",
    "h_ult_cam_fec_okt": "changed_at",
    "h_res_fec": "booked_raw",
    "h_fec_lld": "arrival_raw",
    "h_fec_sda": "departure_raw",
    "h_fec_reg": "registered_raw",
    "h_ult_cam_fec": "changed_raw",
    "Reservacion": "booking_flag",
    "aa_Reservacion": "alt_booking_flag",
    "h_can_res": "source_code",
    "h_cod_reserva": "booking_code",
    "h_edo": "state_code",
    "h_codigop": "postal_code",
    "h_correo_e": "guest_email",
    "h_nom": "guest_name",
    "moneda_cve": "currency_code",
    "Canal_nombre": "channel_name",
}


def _scan(data_dir: StoragePath, name: str, single_line_csv: bool) -> DataFrame:
    parquet_path = data_dir / f"{name}.parquet"
    csv_path = data_dir / f"{name}.csv"
    if parquet_path.exists():
        return scan_parquet(data_dir.spark, parquet_path.uri)
    if csv_path.exists():
        return scan_csv_text(
            data_dir.spark, csv_path.uri, name not in DIMENSIONS, single_line_csv
        )
    raise FileNotFoundError(
        f"There is neither {name}.parquet nor {name}.csv in {data_dir}"
    )


def _apply_reservations_schema(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the reservations schema, requiring only the columns used in cleaning."""
    if SOURCE_COLUMN_MAPPING.keys() & set(df.columns):
        df = df.toDF(
            *[SOURCE_COLUMN_MAPPING.get(column, column) for column in df.columns]
        )
        if "property_id" not in df.columns:
            # The hotel system's export covers a single hotel and has no property ID.
            df = df.withColumn("property_id", lit(1))
    optional_columns = set(schemas.RESERVATIONS.names) - set(
        schemas.CLEANING_INPUT_COLUMNS
    )
    return bind_by_name(df, schemas.RESERVATIONS, optional_columns)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as Parquet or CSV."""
    return bool(StoragePath(spark, str(data_dir)).names(f"{name}.{{parquet,csv}}"))


def read_table(
    spark: SparkSession, data_dir: str, name: str, single_line_csv: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, preferring Parquet if both formats exist.

    Columns are matched by position for dimension tables and by name otherwise. Set
    ``single_line_csv`` only if no CSV field contains a line break; it makes large files splittable.
    """
    df = _scan(StoragePath(spark, str(data_dir)), name, single_line_csv)
    if name == "reservations":
        return _apply_reservations_schema(df)
    apply_schema = bind_by_position if name in DIMENSIONS else bind_by_name
    return apply_schema(df, _SCHEMAS[name])


def read_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the channel, status and room type dimension tables, keyed by table name."""
    readers = [partial(read_table, spark, data_dir, name) for name in DIMENSIONS]
    return dict(zip(DIMENSIONS, run_concurrently(spark, *readers)))
