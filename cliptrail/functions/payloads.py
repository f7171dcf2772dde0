"""Extract post fields and availability status from the site's payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cliptrail.functions.binding import first_match
from cliptrail.functions.json_values import Json
from cliptrail.schemas import ITEM_OBJECTS, ITEM_PATHS

# JSON paths to the post within a payload. "webapp.video-detail" is a single key.
VIDEO_DETAIL = ("__DEFAULT_SCOPE__", "webapp.video-detail")
PHOTO_ITEM = ("itemInfo", "itemStruct")
VIDEO_ITEM = (*VIDEO_DETAIL, *PHOTO_ITEM)

# The key that marks a login-gated item, and the only keys returned for a removed post.
LOGIN_KEY = "serverABVersions"
STATUS_CODE = "statusCode"
STATUS_MESSAGE = "statusMsg"

# Placeholder stored in the warehouse's createTime_web when a visit returned no creation time.
NO_CREATE_TIME = "None"


def resolve_item(payload: Json) -> Column:
    """Return the video item as a variant, falling back to the photo item if missing or empty."""
    video = payload.at(*VIDEO_ITEM)
    photo = payload.at(*PHOTO_ITEM)
    return F.when(video.is_empty(), photo.variant()).otherwise(video.variant())


def is_gated(payload: Json) -> Column:
    """Check whether viewing the full video requires a login."""
    return payload.at(*VIDEO_ITEM, LOGIN_KEY).exists()


def is_unavailable(payload: Json) -> Column:
    """Check whether the site returned only an error status for the post."""
    detail = payload.at(*VIDEO_DETAIL)
    has_only_status = F.sort_array(detail.keys()).eqNullSafe(
        F.lit([STATUS_CODE, STATUS_MESSAGE])
    )
    return has_only_status & ~detail.at(STATUS_CODE).is_zero()


def first_malformed_field(item: Json) -> Column:
    """Return the first `ITEM_OBJECTS` name whose value is neither an object nor empty, or null."""
    return first_match(
        (~item.at(name).is_object() & ~item.at(name).is_empty(), name)
        for name in ITEM_OBJECTS
    )


def item_columns(item: Json) -> dict[str, Column]:
    """Build the 26 record columns derived from the item."""
    return {
        "createTime_web": F.coalesce(
            item.at("createTime").text(), F.lit(NO_CREATE_TIME)
        ),
        "desc": item.at("desc").text(),
        "is_ads": item.at("isAd").boolean(),
        **{column: item.at(*path).text() for column, path in ITEM_PATHS.items()},
    }
