"""Expressions over one tracker issue's ``fields`` JSON.

An issue payload is parsed once into a struct of its top-level members, each
value kept as raw JSON text (``members``); stored as Parquet, a report reads
only the members it uses.  A member is then read on its own
with the schema that member should have, so a member of an unexpected shape
(a string where an object belongs) gives null for that member only instead of
nulling the whole record, which is what a single struct schema would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBERS = "members"

# Schemas of the structured members the reports read.
NAMED = "struct<name:string>"
PERSON = "struct<name:string,displayName:string,emailAddress:string>"
PROJECT = "struct<key:string,name:string>"
PERCENT = "struct<percent:int>"
VOTES = "struct<votes:int>"
KEYED = "struct<key:string>"
WATCHES = "struct<self:string,watchCount:int,isWatching:boolean>"
VERSIONS = "array<struct<id:string,name:string,released:boolean,releaseDate:string>>"
SUBTASKS = "array<struct<key:string>>"
LINKS = "array<struct<type:struct<name:string>,inwardIssue:struct<key:string>,outwardIssue:struct<key:string>>>"
EMAIL = "struct<emailAddress:string>"
EMAILS = "array<struct<emailAddress:string>>"
VALUES = "array<struct<value:string>>"
VALUE = "struct<value:string>"
STRINGS = "array<string>"
STEPS = "struct<steps:array<struct<index:int,step:string,data:string,result:string>>>"
STATUSES = "struct<statuses:array<struct<statusResults:array<struct<latest:int>>>>>"

# Custom field ids of the tracker instance, by meaning.
DEPLOYMENT_TIME = "customfield_10091"
CHANGE_START = "customfield_11483"
BUSINESS_REPRESENTATIVE = "customfield_10100"
TARGET_ENVIRONMENT = "customfield_11880"
BUSINESS_ANALYSTS = "customfield_12383"
APPLICATIONS = "customfield_12705"
PSP = "customfield_12706"
DURATION = "customfield_13180"
RESPONSIBLE = "customfield_15380"
CASE_APPLICATIONS = "customfield_16181"
DEPLOYMENT_TYPE = "customfield_16880"
TEST_STEPS = "customfield_17284"
EXECUTION = "customfield_17290"
LOCATION = "customfield_17291"

# Top-level members that reports read.
MEMBER_NAMES = (
    "summary", "description", "environment", "issuetype", "project", "status", "priority", "resolution", "assignee",
    "reporter", "creator", "created", "updated", "resolutiondate", "lastViewed", "duedate", "timeoriginalestimate",
    "aggregatetimeoriginalestimate", "timeestimate", "aggregatetimeestimate", "timespent", "aggregatetimespent",
    "workratio", "progress", "aggregateprogress", "votes", "parent", "watches", "labels", "versions", "fixVersions",
    "subtasks", "issuelinks", DEPLOYMENT_TIME, CHANGE_START, BUSINESS_REPRESENTATIVE, TARGET_ENVIRONMENT,
    BUSINESS_ANALYSTS, APPLICATIONS, PSP, DURATION, RESPONSIBLE, CASE_APPLICATIONS, DEPLOYMENT_TYPE, TEST_STEPS,
    EXECUTION, LOCATION,
)

# Issue type as plain text, so that a filter on it reaches the stored table.
TYPE_NAME = "type_name"

# Execution codes of a test's latest run.
EXECUTION_CODES = {0: "PASS", 2: "EXECUTING", 3: "FAIL", 1000: "BLOCKED"}
OUTCOMES = ("BLOCKED", "PASS", "EXECUTING", "FAIL")

BROWSE_URL = "https://tracker.portal.example/browse/"


def with_members(issues: DataFrame) -> DataFrame:
    """Add the payload's members as a struct of texts, with the name of the issue type.

    The struct is a column before the type's name is added to it.  In one
    expression Spark would parse the whole payload again for every member.
    """
    texts = T.StructType([T.StructField(n, T.StringType()) for n in MEMBER_NAMES])
    parsed = issues.withColumn(MEMBERS, F.from_json("fields", texts))
    return parsed.withColumn(MEMBERS, F.col(MEMBERS).withField(TYPE_NAME, name_of("issuetype")))


def is_json_object(fields: Column | str = "fields") -> Column:
    """True when the text is one JSON object and nothing else (never null)."""
    c = F.col(fields) if isinstance(fields, str) else fields
    # With a further object after it, text behind the first one changes the list.  The empty
    # name belongs to no member, so the text is read once and no value is copied out of it.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    objects = F.from_json(F.concat(F.lit("["), c, F.lit(",{}]")), "array<struct<``:string>>", strict)
    return F.coalesce(F.transform(objects, lambda o: o.isNotNull()) == F.array(F.lit(True), F.lit(True)), F.lit(False))


def text(name: str, members: str = MEMBERS) -> Column:
    """A member's raw text: a string member unquoted, an object or list as JSON."""
    return F.col(members).getField(name)


def member(name: str, ddl: str, members: str = MEMBERS) -> Column:
    """A member parsed with its own schema; null when it has another shape."""
    return F.from_json(text(name, members), ddl)


def number(name: str, members: str = MEMBERS, kind: str = "bigint") -> Column:
    return text(name, members).try_cast(kind)


def name_of(name: str, members: str = MEMBERS) -> Column:
    return member(name, NAMED, members).getField("name")


def display_name(name: str, members: str = MEMBERS) -> Column:
    return member(name, PERSON, members).getField("displayName")


def account_name(name: str, members: str = MEMBERS) -> Column:
    return member(name, PERSON, members).getField("name")


def first(arr: Column) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.try_element_at(arr, F.lit(1))


def null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def project_key(members: str = MEMBERS) -> Column:
    return member("project", PROJECT, members).getField("key")


def issue_type(members: str = MEMBERS) -> Column:
    return text(TYPE_NAME, members)


def status_name(members: str = MEMBERS) -> Column:
    return name_of("status", members)


def fix_version_names(members: str = MEMBERS) -> Column:
    return F.transform(F.coalesce(member("fixVersions", VERSIONS, members), F.array()), lambda v: v.getField("name"))


def psp_codes(members: str = MEMBERS) -> Column:
    return member(PSP, STRINGS, members)


def link_entries(members: str = MEMBERS) -> Column:
    return F.coalesce(member("issuelinks", LINKS, members), F.array())


def subtask_keys(members: str = MEMBERS) -> Column:
    subs = F.coalesce(member("subtasks", SUBTASKS, members), F.array())
    return F.transform(subs, lambda s: s.getField("key"))


def link_keys_both_sides(members: str = MEMBERS) -> Column:
    """Each link entry's inward key, then its outward key, in entry order; nulls skipped."""
    pairs = F.transform(
        link_entries(members),
        lambda e: F.array(e.getField("inwardIssue").getField("key"), e.getField("outwardIssue").getField("key")),
    )
    return F.array_compact(F.flatten(pairs))


def related_keys(members: str = MEMBERS) -> Column:
    """Issue-log related keys: per link the inward key else the outward key, then subtasks."""
    per_link = F.transform(
        link_entries(members),
        lambda e: F.coalesce(e.getField("inwardIssue").getField("key"), e.getField("outwardIssue").getField("key")),
    )
    return F.array_compact(F.concat(per_link, subtask_keys(members)))


def all_related_keys(members: str = MEMBERS) -> Column:
    """Both sides of every link, then subtask keys, in order; nulls skipped."""
    return F.array_compact(F.concat(link_keys_both_sides(members), subtask_keys(members)))


def execution_outcome(members: str = MEMBERS) -> Column:
    """A test's outcome from its latest run code, else the workflow status name."""
    latest = member(EXECUTION, STATUSES, members)
    run = first(first(latest.getField("statuses")).getField("statusResults"))
    code = run.getField("latest")
    decoded = F.create_map(*[x for k, v in EXECUTION_CODES.items() for x in (F.lit(k), F.lit(v))])
    from_code = F.try_element_at(decoded, code)
    return F.when(issue_type(members) == "Test", F.coalesce(from_code, status_name(members))).otherwise(
        status_name(members)
    )


def browse_url(key: Column | str) -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(BROWSE_URL), c)
