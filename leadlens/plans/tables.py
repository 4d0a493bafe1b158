"""The published CRM tables, built lazily from a landing folder.

``CrmTables`` is the one handle every view and report takes.  Each property
is a DataFrame (a logical plan, nothing runs until an action), built once per
handle so that one report using a table twice shares one plan and Spark can
reuse its exchange.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import normalize as N
from leadlens.operators.stored import StoredTable
from leadlens.sources.landed import read_landed


class CrmTables:
    """Cleaned, current CRM tables over one landing folder."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        fmt: str = "parquet",
        default_location: str | None = None,
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir
        self.fmt = fmt
        self.default_location = default_location

    def raw(self, entity: str) -> DataFrame:
        return read_landed(self.spark, self.landing_dir, entity, self.fmt)

    @cached_property
    def contacts(self) -> DataFrame:
        return N.normalize_contacts(self.raw("contact"))

    @cached_property
    def conversations(self) -> DataFrame:
        return N.normalize_conversations(self.raw("conversation"))

    @cached_property
    def messages(self) -> DataFrame:
        return N.normalize_messages(self.raw("message"), self.raw("conversation"))

    @cached_property
    def opportunities(self) -> DataFrame:
        return N.normalize_opportunities(self.raw("opportunity"))

    @cached_property
    def appointments(self) -> DataFrame:
        return N.normalize_appointments(self.raw("appointment"))

    @cached_property
    def users(self) -> DataFrame:
        return N.normalize_users(self.raw("user"))

    @cached_property
    def pipelines(self) -> DataFrame:
        return N.normalize_pipelines(self.raw("pipeline"))

    @cached_property
    def pipeline_stages(self) -> DataFrame:
        return N.normalize_pipeline_stages(self.raw("pipeline"), self.default_location)

    @cached_property
    def custom_fields(self) -> DataFrame:
        return N.normalize_custom_fields(self.raw("custom_field"), self.default_location)

    @cached_property
    def contact_tags(self) -> DataFrame:
        from leadlens.plans.views import contact_tags

        return contact_tags(self.contacts)

    # What the views need of messages and contacts, aggregated to one row per
    # conversation or contact. A handle may hold them ready instead.

    @cached_property
    def first_inbound(self) -> DataFrame:
        from leadlens.plans.views import inbound_by_conversation

        return inbound_by_conversation(self.messages)

    @cached_property
    def first_responses(self) -> DataFrame:
        from leadlens.plans.views import first_responses

        return first_responses(self.messages)

    def message_counts(self, as_of: str | datetime | None = None) -> DataFrame:
        from leadlens.plans.views import messages_by_conversation

        return messages_by_conversation(self.messages, as_of)

    @cached_property
    def milestones(self) -> DataFrame:
        from leadlens.plans.views import contact_milestones

        return contact_milestones(self)


class PublishedTables(CrmTables):
    """The same handle over the tables that the daily refresh keeps under ``<warehouse>/<Table>``."""

    NAMES = {
        "contacts": "Contacts",
        "conversations": "Conversations",
        "messages": "Messages",
        "opportunities": "Opportunities",
        "appointments": "Appointments",
        "users": "Users",
        "pipelines": "Pipelines",
        "pipeline_stages": "PipelineStages",
        "custom_fields": "CustomFields",
        "contact_tags": "ContactTags",
    }

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        super().__init__(spark, warehouse_dir)
        for attr, name in self.NAMES.items():
            table = StoredTable(spark, f"{warehouse_dir.rstrip('/')}/{name}").read()
            if table is not None:
                self.__dict__[attr] = table
