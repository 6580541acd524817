"""How the archive names its hours: ``YYYY-MM-DD-H`` in UTC, with an hour that is not zero-padded."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import format_string, regexp_replace, when

from forgelake.functions.times import as_utc, hour_of_day, utc_day

HOUR_FILE_SUFFIX = ".json.gz"
_HOUR_FILE = r"^(\d{4}-\d\d-\d\d)-(1?\d|2[0-3])\.json\.gz\z"


def parse_hour(hour: str | datetime) -> datetime:
    """Parse an archive hour from a label or an hour-aligned datetime. Raise ``ValueError`` for other values."""
    if isinstance(hour, datetime):
        utc_time = as_utc(hour)
        if utc_time.minute or utc_time.second or utc_time.microsecond:
            raise ValueError(f"{hour.isoformat()} is not the start of a UTC hour")
        return utc_time
    try:
        return datetime.strptime(hour, "%Y-%m-%d-%H").replace(tzinfo=UTC)
    except ValueError:
        raise ValueError(
            f"{hour!r} is not an archive hour; write it as YYYY-MM-DD-H"
        ) from None


def hour_label(hour: datetime) -> str:
    hour = as_utc(hour)
    return f"{hour.date().isoformat()}-{hour.hour}"


def format_hour_file_name(hour: Column | str) -> Column:
    return format_string(
        f"%s-%d{HOUR_FILE_SUFFIX}", utc_day(hour).cast("string"), hour_of_day(hour)
    )


def parse_hour_file_name(file_name: Column) -> Column:
    """Parse the archive hour from a file name. Return null for non-matching names, such as partial uploads."""
    iso_timestamp = regexp_replace(file_name, _HOUR_FILE, "$1T$2:00:00Z")
    return when(file_name.rlike(_HOUR_FILE), iso_timestamp.try_cast("timestamp"))
