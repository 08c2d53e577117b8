"""Batch model inference on executors.

``generate_text`` sends every request row to a user-supplied text backend
inside ``mapInArrow``: each task builds one backend from a picklable
factory, calls it for its rows (optionally from a few threads) and returns
the row's key with ``output`` or ``error``.  A failing call is repeated after growing
pauses; if it still fails, only its row fails.
The number of partitions times the per-task concurrency bounds the calls in
flight.  Model output is not repeatable, so callers stage it (write it and
read it back) before using it twice.

A backend is any object with ``complete(request: dict) -> str``; the request
holds ``task``, ``text``, ``budget``, ``attempt``, ``messages`` (a list of
``{"role", "content"}`` dicts) and ``temperature``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castdesk.functions.prompts import DEFAULT_PROMPTS, Prompts, with_messages

# Sampling temperature of every request.
TEMPERATURE = 0.9

# Requests whose replies are stored together; at most these are lost with a stopped run.
BATCH_REQUESTS = 10_000
# Requests of a batch that one task works off.
TASK_REQUESTS = 200
# How often a failed call is repeated, and seconds before the first repetition.
RETRIES, PAUSE = 2, 0.5

REQUEST_KEY = ["podcast", "task", "section_no", "attempt"]
REQUEST_DIGEST_KEY = ["task", "attempt", "request"]
# Results carry a digest of the request in place of its text.
RESULT_SCHEMA = T.StructType([
    T.StructField("podcast", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("section_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("budget", T.IntegerType()),
    T.StructField("request", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("replied_at", T.TimestampType()),
])


def _call_rows(factory: Callable[[], object], temperature: float, concurrency: int,
               chunk: int, retries: int, pause: float) -> Callable[[Iterator], Iterator]:
    def run(batches):
        import datetime as dt
        import time

        import pyarrow as pa

        backend = factory()

        def one(row):
            if row["output"] is not None:
                return row["output"], None, row["replied_at"]
            request = {
                "task": row["task"], "text": row["text"], "budget": row["budget"],
                "attempt": row["attempt"], "temperature": temperature,
                "messages": [{"role": m["role"], "content": m["content"]}
                             for m in (row["messages"] if row["messages"] is not None else [])],
            }
            for again in range(retries + 1):
                if again:
                    time.sleep(pause * 2 ** (again - 1))
                try:
                    out, error = backend.complete(request), "backend returned no text"
                except Exception as exc:
                    out, error = None, f"{type(exc).__name__}: {exc}"
                if out is not None:
                    return str(out), None, dt.datetime.now(dt.timezone.utc)
            return None, error, dt.datetime.now(dt.timezone.utc)

        pool = ThreadPoolExecutor(concurrency) if concurrency > 1 else None
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, chunk):
                    part = batch.slice(start, chunk)
                    rows = part.to_pylist()
                    results = list(pool.map(one, rows)) if pool else [one(r) for r in rows]
                    outputs, errors, times = zip(*results, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [*(part.column(name) for name in RESULT_SCHEMA.names[:6]),
                         pa.array(outputs, pa.string()), pa.array(errors, pa.string()),
                         pa.array(times, pa.timestamp("us", "UTC"))], names=RESULT_SCHEMA.names)
        finally:
            if pool:
                pool.shutdown()
            close = getattr(backend, "close", None)
            if callable(close):
                close()
    return run


def ship_package(spark) -> None:
    """Make ``castdesk`` importable in executor Python workers.

    Deployments usually install the package on every node or pass it with
    ``--py-files``; when workers cannot import it, the package is zipped in
    memory once, written to the session's shared store folder and added with
    ``addPyFile``, which Spark copies to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_castdesk_shipped", False):
        return
    import io
    import os
    import zipfile

    import castdesk
    from castdesk.sources.store import hadoop_fs, new_run_root

    package_dir = os.path.dirname(os.path.abspath(castdesk.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = new_run_root(spark, "pyfiles") + "/castdesk.zip"
    fs, path = hadoop_fs(spark, target)
    out = fs.create(path, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    sc._castdesk_shipped = True


def _with_known(requests: DataFrame, known: DataFrame | None) -> DataFrame:
    """Requests with the ``output`` and ``replied_at`` of an equal, answered request.

    Requests are equal by task, attempt and digest, whatever their episode and section
    number: a section keeps its reply when the sections before it have changed.
    """
    if known is None:
        return requests.withColumns({"output": F.lit(None).cast("string"),
                                     "replied_at": F.lit(None).cast("timestamp")})
    key = REQUEST_DIGEST_KEY
    answers = (known.filter(F.col("output").isNotNull()).groupBy(*key)
               .agg(F.max(F.struct("replied_at", "output")).alias("_answer")))
    same = reduce(and_, (requests[c].eqNullSafe(answers[c]) for c in key))
    return requests.join(answers, same, "left").select(
        *[requests[c] for c in requests.columns], "_answer.output", "_answer.replied_at")


def _addressed(requests: DataFrame, prompts: Prompts, known: DataFrame | None) -> DataFrame:
    """Requests with their digest and, where ``known`` results hold it, their answer."""
    digest = F.sha2(F.to_json(F.struct(F.lit(repr(prompts)).alias("prompts"), "budget", "text")),
                    256)
    return _with_known(requests.withColumn("request", digest), known)


def generate_text(requests: DataFrame, backend_factory: Callable[[], object],
                  partitions: int | None = None, concurrency: int = 1, chunk: int = 16,
                  temperature: float = TEMPERATURE, prompts: Prompts = DEFAULT_PROMPTS,
                  known: DataFrame | None = None, retries: int = RETRIES,
                  pause: float = PAUSE) -> DataFrame:
    """Call the backend for every request row; adds ``output``, ``error``, ``replied_at``.

    Rows are hash-partitioned on (podcast, task, section_no, attempt) so the
    sections of one long episode spread over many tasks.  ``partitions``
    defaults to the session's shuffle partition count.  Messages are built after
    that shuffle.  A request that ``known`` results already answer, with the same
    text, budget and prompts, takes that answer without a call.
    """
    return _generate(_addressed(requests, prompts, known), backend_factory, partitions, concurrency,
                     chunk, temperature, prompts, retries, pause)


def _generate(addressed, backend_factory, partitions, concurrency=1, chunk=16,
              temperature=TEMPERATURE, prompts=DEFAULT_PROMPTS, retries=RETRIES, pause=PAUSE):
    ship_package(addressed.sparkSession)
    n = partitions or int(addressed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_messages(addressed.repartition(n, *REQUEST_KEY), prompts).mapInArrow(
        _call_rows(backend_factory, temperature, concurrency, chunk, retries, pause), RESULT_SCHEMA)


def generate_in_batches(requests: DataFrame, store, name: str,
                        backend_factory: Callable[[], object], partitions: int | None = None,
                        batch_requests: int = BATCH_REQUESTS, prompts: Prompts = DEFAULT_PROMPTS,
                        memory: DataFrame | None = None, **options) -> DataFrame:
    """Like ``generate_text``, with the replies stored after every ``batch_requests`` calls.

    The requests are written to ``store`` first and worked off file by file. A
    call with the same ``name``, after a stop, takes the stored replies whose
    requests are unchanged. So it repeats at most the calls of the batch that was
    stopped.  ``memory`` holds replies of earlier runs, which are taken in the same way.
    """
    replies = f"{name}_batches"
    known = store.read_since(replies) if store.exists(replies) else None
    if memory is not None:
        known = memory if known is None else known.select(*memory.columns).unionByName(memory)
    todo = _addressed(requests, prompts, known)
    spark = requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Calls are dealt to tasks by the request key. Files are dealt by another hash of it:
    # else the requests of one file would all meet again in one task.
    # An answered request needs no text any more.
    todo = store.write(f"{name}_requests", todo.withColumn(
        "text", F.when(F.col("output").isNull(), F.col("text"))).repartition(
            n, F.xxhash64(*REQUEST_KEY)), maxRecordsPerFile=batch_requests, compression="zstd")
    files = store.files(f"{name}_requests")
    size = max(1, len(files) * batch_requests // max(1, todo.count()))
    tasks = partitions or min(n, 1 + batch_requests // TASK_REQUESTS)
    first = store.next_version(replies)
    for number, start in enumerate(range(0, len(files), size), first):
        batch = spark.read.schema(todo.schema).parquet(*files[start:start + size])
        _generate(batch, backend_factory, tasks, prompts=prompts, **options).write.parquet(
            store.path(replies, number))
    return store.read_since(replies, first)


def stage(df: DataFrame, store, name: str, base_id: int = 0) -> DataFrame:
    """Persist model results as table ``name`` of ``store`` and read them back.

    Adds a run-unique ``reply_id``: ``base_id`` plus a monotonically
    increasing id fixed at write time, so later reads see the same ids.
    """
    with_ids = df.withColumn("reply_id", F.lit(base_id) + F.monotonically_increasing_id())
    return store.write(name, with_ids)
