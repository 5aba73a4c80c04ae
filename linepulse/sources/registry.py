"""Input table definitions: columns, types, grain and accepted values."""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "msisdn"


@dataclass(frozen=True)
class Source:
    """The definition of a source extract that the mart is built from."""

    name: str
    description: str
    view: str
    columns: dict[str, str]
    accepted_values: dict[str, tuple[str, ...]] = field(default_factory=dict)
    one_row_per_line: bool = True
    must_be_subscriber: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def measures(self) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type == "double"
        ]


SUBSCRIBERS = Source(
    name="subscribers",
    description="The base: every line with its contract, device, revenue and VoLTE quality.",
    view="stg_subscribers",
    columns={
        "msisdn": "bigint",
        "dt": "date",
        "line_type": "string",
        "line_subscription_date": "date",
        "screen_type": "string",
        "p_segment": "string",
        "arpu": "double",
        "voice_traffic": "double",
        "volte_success_ratio": "double",
        "volte_drop_ratio": "double",
    },
    # The categories that the operator uses; PP is prepaid and PT postpaid.
    accepted_values={
        "line_type": ("PP", "PT"),
        "screen_type": ("Smartphone", "Feature Phone", "Tablet", "IoT Device"),
        "p_segment": ("Mass", "High Value", "Youth", "SOHO"),
    },
)
DEVICE_LOCATION = Source(
    name="device_location",
    description="The site that usually serves a line by day, in the evening and at night.",
    view="stg_device_location",
    columns={
        "msisdn": "bigint",
        "h09toh16_site": "string",
        "h17toh00_site": "string",
        "h01toh08_site": "string",
    },
)
NETWORK_VOICE = Source(
    name="network_voice",
    description="The latest 2G call quality of the lines that were measured.",
    view="stg_network_voice",
    columns={
        "msisdn": "bigint",
        "dt": "date",
        "call_success_ratio_2g": "double",
        "call_drop_ratio_2g": "double",
    },
)
NETWORK_DATA = Source(
    name="network_data",
    description="The latest data volume, in Kbit, and download speed of the lines that were measured.",
    view="stg_network_data",
    columns={
        "msisdn": "bigint",
        "dt": "date",
        "data_traffic": "double",
        "dl_traffic_4g": "double",
        "dl_traffic_5g": "double",
        "dl_throughput_4g": "double",
        "dl_throughput_5g": "double",
    },
)
COMPLAINTS = Source(
    name="complaints",
    description="The ticket log. Tickets have no id, so equal rows are separate tickets.",
    view="stg_complaints",
    columns={"msisdn": "bigint", "dt": "date", "sr_classification": "string"},
    # The classifications that customer care agents can assign to a ticket.
    accepted_values={"sr_classification": ("Technical", "Billing", "Other")},
    one_row_per_line=False,
    must_be_subscriber=True,
)
CHURN_LABEL = Source(
    name="churn_label",
    description="The lines that churned. A line that is absent has not.",
    view="stg_churn",
    columns={"msisdn": "bigint", "dt": "date"},
    must_be_subscriber=True,
)

SOURCES = {
    source.name: source
    for source in (
        SUBSCRIBERS,
        DEVICE_LOCATION,
        NETWORK_VOICE,
        NETWORK_DATA,
        COMPLAINTS,
        CHURN_LABEL,
    )
}

# Snapshot history feeds. If a line has multiple records for a day, the highest record_id takes precedence.
HISTORIES = {
    "subscriber_history": SUBSCRIBERS,
    "network_voice_history": NETWORK_VOICE,
    "network_data_history": NETWORK_DATA,
}

SCHEMAS = {
    **{name: source.schema for name, source in SOURCES.items()},
    **{
        name: f"record_id bigint, {source.schema}, loaded_at timestamp_ntz"
        for name, source in HISTORIES.items()
    },
    "landing_lines": "file_name string, line_no bigint, run_date date, source_name string, line_text string",
    "check_rules": (
        "rule_id bigint, check_name string, check_type string, table_name string, column_name string, "
        "accepted_values array<string>, parent_table string, parent_column string"
    ),
}
