"""Column expressions for titles and the ``in_<platform>`` flags of the merged catalog."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.text import strip
from tallymill.schemas import PLATFORM_NAMES, PLATFORMS


def validate_platform(platform: str) -> str:
    """Return the name if it is a known platform, else raise ``ValueError``."""
    if platform not in PLATFORMS:
        raise ValueError(
            f"{platform!r} is not one of the platforms {', '.join(PLATFORMS)}"
        )
    return platform


def title_key(title: ColumnOrName) -> Column:
    """Build the merge key for listings by lowercasing and trimming the title."""
    return strip(F.lower(title))


def platform_rank(platform: ColumnOrName) -> Column:
    """Return a platform's merge priority, where 0 is the highest."""
    return (F.array_position(F.lit(list(PLATFORMS)), as_column(platform)) - 1).cast(
        "int"
    )


def platform_by_priority(rank: Column) -> Column:
    """Return the platform with the given merge priority."""
    return F.get(F.lit(list(PLATFORMS)), rank)


def is_on_platform(platform: str) -> Column:
    """Check whether the title is available on the platform."""
    return F.col(f"in_{validate_platform(platform)}")


def platform_count() -> Column:
    """Count the platforms the title is available on."""
    first_flag, *other_flags = (
        is_on_platform(platform).cast("int") for platform in PLATFORMS
    )
    return sum(other_flags, first_flag)


def is_exclusive_to(platform: str) -> Column:
    """Check whether the title is available only on the given platform."""
    return is_on_platform(platform) & (platform_count() == 1)


def platforms_list() -> Column:
    """Return the display names of the platforms the title is available on, in priority order."""
    names = (
        F.when(is_on_platform(platform), name)
        for platform, name in PLATFORM_NAMES.items()
    )
    return F.array_compact(F.array(*names))
