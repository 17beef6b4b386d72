"""Maintenance commands that repair, compact and clean the output of the routing jobs."""

from argparse import Namespace

from sortyard.cli import options as opt
from sortyard.cli.options import command
from sortyard.jobs import archive, customers, delivery, export_audits, stores
from sortyard.jobs.erasure import CustomerStores
from sortyard.jobs.revalidation import VersionedTables
from sortyard.sinks.folders import Folder
from sortyard.sinks.rest_tables import RequestJournal
from sortyard.sinks.tables import TableWriter
from sortyard.sources.text_files import TextFiles
from sortyard.streaming.side_outputs import Quarantine
from sortyard.streaming.upsert import CurrentCustomers

_ALERTS = opt.required_option(
    "--alerts-folder", "the alert folder of a routing job", type=TextFiles
)
_NAME = opt.required_option(
    "--name", "names this run; another run of the same name sends nothing twice"
)


@command(opt.DATA, *opt.CITIES, *opt.TABLES, _NAME)
def redeliver(given: Namespace) -> None:
    """Resend the records that appear only in failed requests in the request_log table."""
    data = opt.data(given)
    writer = TableWriter(opt.tables(given), given.on_error)
    delivery.redeliver(
        data["request_log"], data.messages, opt.cities(given), writer, given.name
    )


@command(
    opt.required_option("--earlier", "journal of an earlier run", type=RequestJournal),
    *opt.TABLES,
)
def retry_refused(given: Namespace) -> None:
    """Retry the failed requests of a finished run, logging them to a new journal."""
    writer = TableWriter(opt.tables(given), given.on_error)
    delivery.retry_refused(opt.spark(), given.earlier, writer)


@command(
    opt.required_option("--quarantine", "its folder", type=Quarantine),
    *opt.CITIES,
    opt.OUTPUT,
)
def release_dropped(given: Namespace) -> None:
    """Add the customers that a city list now accepts from 'follow quarantine' to a table."""
    given.quarantine.release(opt.spark(), opt.cities(given), Folder(given.output))


@command(_ALERTS, opt.OUTPUT, opt.QUARANTINE)
def compact_alerts(given: Namespace) -> None:
    """Compact the alert folder's small JSON files into one Parquet table."""
    archive.compact_archive(
        given.alerts_folder.archived_lines(opt.spark()), given.output, given.quarantine
    )


@command(_ALERTS, opt.DATA, *opt.CITIES, opt.TOPIC, opt.QUARANTINE)
def redrive_alerts(given: Namespace) -> None:
    """Repair archived alerts and republish those that now pass validation to the raw topic."""
    lines_df = given.alerts_folder.archived_lines(opt.spark())
    source_df = opt.data(given)["customer_records"]
    archive.redrive(
        lines_df, source_df, opt.cities(given), given.topic, given.quarantine
    )


@command(opt.DATA, opt.QUARANTINE, opt.RESULT)
def account_exports(given: Namespace) -> None:
    """Count each export's records by outcome, and quarantine those with encoding errors."""
    opt.write_or_show(
        export_audits.audit_record_counts(opt.data(given).exports, given.quarantine),
        given,
    )


@command(opt.DATA, opt.OUTPUT, opt.QUARANTINE)
def clean_types(given: Namespace) -> None:
    """Write the customer table with typed columns, quarantining rows that fail to cast."""
    customers.clean_types(
        opt.data(given)["customer_records"], given.output, given.quarantine.path
    )


@command(opt.DATA, opt.OUTPUT)
def dedupe(given: Namespace) -> None:
    """Rewrite the stored customers without the duplicates inserted by job restarts."""
    customers.deduplicate_customers(opt.data(given)["stored_customers"], given.output)


@command(opt.DATA, *opt.CITIES, opt.OUTPUT)
def revalidate(given: Namespace) -> None:
    """Move stored customers that fail city validation from the accepted table to the alert table."""
    tables = VersionedTables(given.output)
    tables.create(opt.data(given)["stored_customers"])
    tables.revalidate(opt.spark(), opt.cities(given))


@command(opt.DATA, opt.OUTPUT)
def seed_customers(given: Namespace) -> None:
    """Start the table of 'follow current-customers' from the stored customers."""
    CurrentCustomers(given.output).create(opt.data(given)["stored_customers"])


@command(opt.required_option("--table", "its folder", type=CurrentCustomers))
def maintain_customers(given: Namespace) -> None:
    """Compact the table of a stopped 'follow current-customers'; list the subfolders to expire."""
    for path in given.table.maintain(opt.spark()).superseded_paths:
        print(path)


@command(
    opt.required_option(
        "--usa-folder", "the accepted folder of a routing job", type=TextFiles
    ),
    opt.DATA,
    *opt.TABLES,
    opt.QUARANTINE,
    _NAME,
)
def backfill(given: Namespace) -> None:
    """Backfill customers that are in the accepted folder but missing from the stored customers."""
    data = opt.data(given)
    lines_df = given.usa_folder.archived_lines(opt.spark())
    writer = TableWriter(opt.tables(given), given.on_error)
    stores.backfill_table(
        lines_df, data["stored_customers"], writer, given.quarantine, given.name
    )


@command(opt.DATA, opt.OUTPUT)
def erase_deleted(given: Namespace) -> None:
    """Copy the customer table and both archives, erasing customers deleted from the source."""
    data = opt.data(given)
    customer_stores = CustomerStores(given.output)
    customer_stores.create(
        data["stored_customers"], data["accepted_archive"], data["alert_archive"]
    )
    customer_stores.erase_deleted(data["customer_records"])
