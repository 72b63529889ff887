"""The forum dump's table catalog.

Each of the eight XML files of a dump holds one table.  A record is one
``<row .../>`` element whose attributes carry the values; the catalog maps
every declared attribute to its curated column name and SQL type, and marks
the columns the export declares as required (never NULL).  Attributes that
are not declared are ignored on ingest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

SQL_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class Field:
    attribute: str
    column: str
    sql_type: str
    required: bool


@dataclass(frozen=True)
class TableSpec:
    name: str
    file_name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [f.column for f in self.fields if f.required]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.column, SQL_TYPES[f.sql_type], True) for f in self.fields]
        )


def _spec(name: str, file_name: str, rows: list[tuple[str, str, str, bool]]) -> TableSpec:
    return TableSpec(name, file_name, tuple(Field(*r) for r in rows))


# Attribute, column, type and required flag of every declared field, in the
# column order of the curated tables.
BADGES = _spec("badges", "Badges.xml", [
    ("Id", "id", "bigint", True),
    ("UserId", "user_id", "bigint", True),
    ("Name", "name", "string", True),
    ("Date", "date", "timestamp", True),
    ("Class", "class", "int", True),
    ("TagBased", "tag_based", "boolean", True),
])

COMMENTS = _spec("comments", "Comments.xml", [
    ("Id", "id", "bigint", True),
    ("PostId", "post_id", "bigint", True),
    ("Score", "score", "int", True),
    ("Text", "text", "string", True),
    ("CreationDate", "creation_date", "timestamp", True),
    ("UserDisplayName", "user_display_name", "string", False),
    ("UserId", "user_id", "bigint", False),
    ("ContentLicense", "content_license", "string", True),
])

POST_HISTORY = _spec("post_history", "PostHistory.xml", [
    ("Id", "id", "bigint", True),
    ("PostHistoryTypeId", "post_history_type_id", "int", True),
    ("PostId", "post_id", "bigint", True),
    ("RevisionGUID", "revision_guid", "string", True),
    ("CreationDate", "creation_date", "timestamp", True),
    ("UserId", "user_id", "bigint", False),
    ("UserDisplayName", "user_display_name", "string", False),
    ("Comment", "comment", "string", False),
    ("Text", "text", "string", False),
    ("ContentLicense", "content_license", "string", False),
])

POST_LINKS = _spec("post_links", "PostLinks.xml", [
    ("Id", "id", "bigint", True),
    ("CreationDate", "creation_date", "timestamp", True),
    ("PostId", "post_id", "bigint", True),
    ("RelatedPostId", "related_post_id", "bigint", True),
    ("LinkTypeId", "link_type_id", "int", True),
])

POSTS = _spec("posts", "Posts.xml", [
    ("Id", "id", "bigint", True),
    ("PostTypeId", "post_type_id", "int", True),
    ("AcceptedAnswerId", "accepted_answer_id", "bigint", False),
    ("ParentId", "parent_id", "bigint", False),
    ("CreationDate", "creation_date", "timestamp", True),
    ("Score", "score", "int", True),
    ("ViewCount", "view_count", "int", False),
    ("Body", "body", "string", True),
    ("OwnerUserId", "owner_user_id", "bigint", False),
    ("OwnerDisplayName", "owner_display_name", "string", False),
    ("LastEditorUserId", "last_editor_user_id", "bigint", False),
    ("LastEditorDisplayName", "last_editor_display_name", "string", False),
    ("LastEditDate", "last_edit_date", "timestamp", False),
    ("LastActivityDate", "last_activity_date", "timestamp", True),
    ("Title", "title", "string", False),
    ("Tags", "tags", "string", False),
    ("AnswerCount", "answer_count", "int", False),
    ("CommentCount", "comment_count", "int", True),
    ("FavoriteCount", "favorite_count", "int", False),
    ("ClosedDate", "closed_date", "timestamp", False),
    ("CommunityOwnedDate", "community_owned_date", "timestamp", False),
    ("ContentLicense", "content_license", "string", True),
])

TAGS = _spec("tags", "Tags.xml", [
    ("Id", "id", "string", True),
    ("TagName", "tag_name", "string", False),
    ("Count", "count", "int", True),
    ("ExcerptPostId", "excerpt_post_id", "bigint", False),
    ("WikiPostId", "wiki_post_id", "string", False),
])

USERS = _spec("users", "Users.xml", [
    ("Id", "id", "bigint", True),
    ("Reputation", "reputation", "int", True),
    ("CreationDate", "creation_date", "timestamp", True),
    ("DisplayName", "display_name", "string", True),
    ("LastAccessDate", "last_access_date", "timestamp", True),
    ("WebsiteUrl", "website_url", "string", False),
    ("Location", "location", "string", False),
    ("AboutMe", "about_me", "string", False),
    ("Views", "views", "int", True),
    ("UpVotes", "up_votes", "int", True),
    ("DownVotes", "down_votes", "int", True),
    ("ProfileImageUrl", "profile_image_url", "string", False),
    ("AccountId", "account_id", "bigint", False),
])

VOTES = _spec("votes", "Votes.xml", [
    ("Id", "id", "bigint", True),
    ("PostId", "post_id", "bigint", True),
    ("VoteTypeId", "vote_type_id", "int", True),
    ("UserId", "user_id", "bigint", False),
    ("CreationDate", "creation_date", "timestamp", True),
    ("BountyAmount", "bounty_amount", "int", False),
])

CATALOG: dict[str, TableSpec] = {
    s.name: s
    for s in (BADGES, COMMENTS, POST_HISTORY, POST_LINKS, POSTS, TAGS, USERS, VOTES)
}

TABLE_NAMES = tuple(CATALOG)


def load_catalog(text: str) -> dict[str, TableSpec]:
    """Table specs from a JSON catalog, so that a new dump table needs no code.

    One entry per XML file, named after it without ``.xml``: ``schema`` is a
    Spark schema in JSON whose fields are the attributes (a leading ``_`` is
    dropped; not nullable means required), ``column_renames`` lists the
    column names in the same order, and ``file_name`` names the table.
    Raises ValueError for a wrong number of names, names that repeat, or a
    type that the ingest cannot convert.
    """
    names = {t: n for n, t in SQL_TYPES.items()}
    found: dict[str, TableSpec] = {}
    for source, entry in json.loads(text).items():
        fields = T.StructType.fromJson(entry["schema"]).fields
        columns, table = entry["column_renames"], entry["file_name"]
        if len(columns) != len(fields):
            raise ValueError(f"{source}: {len(columns)} column names for {len(fields)} attributes")
        if len(set(columns)) != len(columns) or table in found:
            raise ValueError(f"{source}: repeated column or table name")
        if other := [f.name for f in fields if f.dataType not in names]:
            raise ValueError(f"{source}: unsupported type of {', '.join(other)}")
        rows = [(f.name.removeprefix("_"), c, names[f.dataType], not f.nullable) for f, c in zip(fields, columns)]
        found[table] = _spec(table, f"{source}.xml", rows)
    return found


def catalog_json(specs: dict[str, TableSpec]) -> str:
    """The JSON catalog that :func:`load_catalog` reads as ``specs``."""

    def entry(spec: TableSpec) -> dict:
        fields = [T.StructField(f"_{f.attribute}", SQL_TYPES[f.sql_type], not f.required) for f in spec.fields]
        return {"schema": T.StructType(fields).jsonValue(), "column_renames": spec.columns, "file_name": spec.name}

    return json.dumps({spec.file_name.removesuffix(".xml"): entry(spec) for spec in specs.values()}, indent=1)
