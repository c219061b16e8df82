"""Queries over raw extract lines: loading by header, quarantine, and cleaning."""

from tarmac.operators.cleaning import prepare_flights
from tarmac.plans.jobs import write_prepared
from tarmac.session import new_work_dir
from tarmac.sources.extracts import parse_extract_lines, write_extract_records
from tarmac.sources.tables import read_csv_lines


def load_flights_csv(spark, data_dir):
    """Records of the extract lines, columns matched by each file's header."""
    parsed = parse_extract_lines(read_csv_lines(spark, data_dir))
    return write_extract_records(parsed, new_work_dir(spark, "extracts")).records


def csv_bad_lines(spark, data_dir):
    """Extract lines that cannot be loaded, with their field count."""
    return parse_extract_lines(read_csv_lines(spark, data_dir)).bad_lines


def prepare_flights_from_csv(spark, data_dir):
    """The prepared 19-column table built from raw extract lines."""
    out_dir = new_work_dir(spark, "extracts")
    written = write_extract_records(parse_extract_lines(read_csv_lines(spark, data_dir)), out_dir)
    records = written.records.drop("file_name", "line_no")
    return write_prepared(prepare_flights(records), out_dir).prepared
