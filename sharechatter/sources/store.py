"""The store: a database of the posts table, the accounts table and the jobs' auxiliary tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sharechatter import files, schemas
from sharechatter.sources.tables import DEFINITION_FILE, TransactionalTable, TableSpec

POSTS = TableSpec("posts", schemas.POST, ("tweet_id",))
ACCOUNTS = TableSpec("accounts", schemas.ACCOUNT, ("user_id",))


class Store:
    """A directory of tables on shared storage.

    Opening a store creates it and its two main tables if they do not exist, and preserves existing data.
    ``posts_origin`` and ``accounts_origin`` point to existing Parquet data that seeds a new store;
    that data is read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        posts_origin: str | None = None,
        accounts_origin: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._opened: dict[str, TransactionalTable] = {}
        self.posts = self.table(POSTS, posts_origin)
        self.accounts = self.table(ACCOUNTS, accounts_origin)

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> Store:
        """Open an existing store. Raise if it is missing, so that a mistyped path does not create an empty one."""
        if not files.exists(spark, f"{root}/{POSTS.name}/{DEFINITION_FILE}"):
            raise FileNotFoundError(f"There is no store at {root}.")
        return cls(spark, root)

    @property
    def ticker_path(self) -> str:
        """The path of the store's ticker file."""
        return f"{self.root}/tickers"

    def table(self, spec: TableSpec, origin: str | None = None) -> TransactionalTable:
        """Open a table, creating it if it does not exist."""
        if spec.name not in self._opened:
            self._opened[spec.name] = TransactionalTable.create_if_absent(
                self.spark, f"{self.root}/{spec.name}", spec, origin
            )
        return self._opened[spec.name]

    def tables(self) -> dict[str, TransactionalTable]:
        """Return all tables in the store by name, including those created by other jobs."""
        return {
            name: TransactionalTable(self.spark, f"{self.root}/{name}")
            for name in files.list_names(self.spark, self.root)
            if files.exists(self.spark, f"{self.root}/{name}/{DEFINITION_FILE}")
        }

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temporary view of the same name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def checkpoint_path(self, job_name: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the tables it tracks."""
        return f"{self.root}/checkpoints/{job_name}"

    def model_path(self, model_name: str) -> str:
        """Return the path where a trained model is saved."""
        return f"{self.root}/models/{model_name}"
