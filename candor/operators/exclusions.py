"""Who must not be recommended for a posting.

A posting's exclusion set is the union of its applicants (any status, pooled over postings that share
the global ID), everyone recorded for it in the ledger on any date, and all staff. NULL IDs drop and
IDs compare exactly.

At scale the set is kept as ``(job_global_id, candidate_id)`` rows, which shuffle on both columns and
so spread a hot posting over many tasks. Staff apply to every posting, so the selection path
anti-joins them by candidate alone and never builds the posting x staff product; only the outputs
that must list it (``exclusion_pairs``, ``exclusion_sets``) do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions.arrays import array_default_empty
from candor.functions.json_ids import decode_json_id


def known_keys(job_config: DataFrame, jobs: DataFrame) -> DataFrame:
    """Requested keys that equal some posting's global ID exactly: job_global_id plus config columns.

    Key frames passed to the operators below hold each job_global_id once, as the job config does.
    """
    ids = jobs.select(F.col("global_id").alias("job_global_id"))
    return job_config.join(ids, "job_global_id", "left_semi")


def posting_map(jobs: DataFrame) -> DataFrame:
    """Internal posting ID to public posting ID: job_id, job_global_id."""
    return jobs.select(F.col("id").alias("job_id"), F.col("global_id").alias("job_global_id"))


def postings_of(keys: DataFrame, jobs: DataFrame) -> DataFrame:
    """The posting map restricted to a set of global IDs (postings sharing an ID all stay)."""
    return posting_map(jobs).join(keys.select("job_global_id"), "job_global_id", "left_semi")


def applicant_pairs(applications: DataFrame, postings: DataFrame, users: DataFrame,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Applications mapped to public IDs; orphans drop, copies repeat, candidate_id may be NULL.

    ``postings`` is a posting map (``posting_map`` or a restricted ``postings_of``), so only the
    applications of the postings of interest reach the user join.
    """
    u = users.select(F.col("id").alias("user_id"), F.col("global_id").alias("candidate_id"))
    a = applications.select("job_id", "user_id", *extra)
    return a.join(postings, "job_id").join(u, "user_id").select("job_global_id", "candidate_id", *extra)


def ledger_decode(ledger: DataFrame) -> DataFrame:
    """Ledger rows with JSON-typed candidate IDs decoded; repeats kept, undecodable IDs NULL."""
    return ledger.select(
        F.col("job_id").alias("job_global_id"), "recommend_at",
        decode_json_id(F.col("candidate_id")).alias("candidate_id"))


def staff_ids(staff: DataFrame) -> DataFrame:
    """Distinct non-NULL staff IDs as candidate_id."""
    return (staff.select(F.col("user_global_id").alias("candidate_id"))
            .filter(F.col("candidate_id").isNotNull()).distinct())


def history_pairs(keys: DataFrame | None, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                  ledger: DataFrame, with_source: bool = False) -> DataFrame:
    """Applicant and ledger exclusions (no staff) as (job_global_id, candidate_id) rows, repeats kept.

    With ``keys`` the postings are restricted first, so only their applications and ledger rows
    are read onward. With ``with_source`` a ``source`` column ('applied' or 'ledger') is kept and
    rows are distinct per source. Anti-joins need no distinct rows; callers that list pairs take
    one distinct over everything they union.
    """
    posting_ids = postings_of(keys, jobs) if keys is not None else posting_map(jobs)
    applied = applicant_pairs(applications, posting_ids, users).withColumn("source", F.lit("applied"))
    led = ledger_decode(ledger).select("job_global_id", "candidate_id").withColumn("source", F.lit("ledger"))
    if keys is not None:
        led = led.join(keys.select("job_global_id"), "job_global_id", "left_semi")
    pairs = applied.unionByName(led).filter(F.col("candidate_id").isNotNull())
    if with_source:
        return pairs.distinct()
    return pairs.select("job_global_id", "candidate_id")


def dealt(keys: DataFrame) -> DataFrame:
    """The same rows spread evenly over as many parts as the session shuffles into.

    Rows of keys are few bytes, which adaptive execution would put into one task. Each is about to be paired with all
    staff, and that is work for many tasks. Dealing by posting would not do: Spark leaves such a step out where the rows
    are already grouped by posting, and then puts them together all the same.
    """
    return keys.repartition(int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def staff_pairs(keys: DataFrame, staff: DataFrame) -> DataFrame:
    """Every key paired with every staff ID, the staff part of the exclusion set.

    The output is the product by definition. Tasks make it where it is used, from their keys and the broadcast staff
    list, and it is never shuffled.
    """
    return dealt(keys.select("job_global_id").distinct()).crossJoin(F.broadcast(staff_ids(staff)))


def own_pairs(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
              ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """What each key excludes besides staff, one row per distinct (job_global_id, candidate_id)."""
    hist = history_pairs(keys, applications, jobs, users, ledger)
    return hist.join(staff_ids(staff), "candidate_id", "left_anti").select("job_global_id", "candidate_id").distinct()


def exclusion_pairs(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                    ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """The full exclusion set of each key, one row per distinct (job_global_id, candidate_id)."""
    return own_pairs(keys, applications, jobs, users, ledger, staff).unionByName(staff_pairs(keys, staff))


def own_lists(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
              ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """Per key, what it excludes besides staff as the sorted array ``own_ids``; [] for keys without any."""
    lists = own_pairs(keys, applications, jobs, users, ledger, staff) \
        .groupBy("job_global_id").agg(F.sort_array(F.collect_list("candidate_id")).alias("own_ids"))
    return keys.select("job_global_id").join(lists, "job_global_id", "left") \
        .withColumn("own_ids", array_default_empty(F.col("own_ids")))


def with_staff(lists: DataFrame, staff: DataFrame) -> DataFrame:
    """Rows of ``own_lists`` with the whole sorted exclusion list, ``excluded_ids``, in place of ``own_ids``.

    Whole lists are long and nearly the same for all postings. They are put together last, after every join, so
    that only postings' own IDs are shuffled or stored. Both parts are sorted, so sorting them together is one merge.
    """
    everywhere = staff_ids(staff).agg(F.sort_array(F.collect_list("candidate_id")).alias("staff_ids"))
    return dealt(lists).crossJoin(F.broadcast(everywhere)) \
        .withColumn("excluded_ids", F.sort_array(F.concat("staff_ids", "own_ids"))) \
        .withColumn("n_excluded", (F.size("staff_ids") + F.size("own_ids")).cast("bigint")).drop("own_ids", "staff_ids")


def exclusion_sets(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                   ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """Per key, the sorted exclusion array and its length; [] for keys with nobody to exclude."""
    sets = with_staff(own_lists(keys, applications, jobs, users, ledger, staff), staff)
    return sets.select("job_global_id", "n_excluded", "excluded_ids")


def job_histories(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    """Per key, applicant IDs (one per application row) and ledger IDs (one per row), sorted."""
    applied = (applicant_pairs(applications, postings_of(keys, jobs), users)
               .groupBy("job_global_id").agg(F.array_sort(F.collect_list("candidate_id")).alias("applied")))
    recommended = (ledger_decode(ledger).join(keys.select("job_global_id"), "job_global_id", "left_semi")
                   .groupBy("job_global_id").agg(F.array_sort(F.collect_list("candidate_id")).alias("recommended")))
    out = keys.select("job_global_id").join(applied, "job_global_id", "left") \
        .join(recommended, "job_global_id", "left")
    return out.select("job_global_id", array_default_empty(F.col("applied")).alias("applied"),
                      array_default_empty(F.col("recommended")).alias("recommended"))


def exclusion_source_counts(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                            ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """Per key: distinct IDs from applications, ledger and staff, and the size of their union.

    The union size is |applied or ledger| + |staff| - |(applied or ledger) that are staff|, so
    the staff product is never built.
    """
    hist = history_pairs(keys, applications, jobs, users, ledger, with_source=True)
    staff_set = staff_ids(staff).withColumn("is_staff", F.lit(True))
    n_staff = staff_set.agg(F.count("*").alias("n_staff"))
    per_member = (hist.groupBy("job_global_id", "candidate_id")
                  .agg(F.max(F.col("source") == "applied").alias("in_applied"),
                       F.max(F.col("source") == "ledger").alias("in_ledger"))
                  .join(staff_set, "candidate_id", "left"))
    per_key = per_member.groupBy("job_global_id").agg(
        F.count_if("in_applied").alias("n_applied"),
        F.count_if("in_ledger").alias("n_ledger"),
        F.count("*").alias("n_history"),
        F.count_if(F.coalesce("is_staff", F.lit(False))).alias("n_history_staff"),
    )
    out = keys.select("job_global_id").join(per_key, "job_global_id", "left").crossJoin(n_staff)
    z = F.lit(0).cast("bigint")
    return out.select(
        "job_global_id",
        F.coalesce("n_applied", z).cast("bigint").alias("n_applied"),
        F.coalesce("n_ledger", z).cast("bigint").alias("n_ledger"),
        F.col("n_staff").cast("bigint").alias("n_staff"),
        (F.coalesce("n_history", z) + F.col("n_staff") - F.coalesce("n_history_staff", z))
        .cast("bigint").alias("n_excluded"),
    )


def exclusions_as_of(keys: DataFrame, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                     ledger: DataFrame, staff: DataFrame, cutoff: str) -> DataFrame:
    """The exclusion set as it stood before ``cutoff`` (a date): applications created and ledger rows
    dated before it, and all staff. Late-landed rows count by their own dates."""
    apps = applications.filter(F.col("created_at") < F.to_timestamp_ntz(F.lit(cutoff)))
    led = ledger.filter(F.col("recommend_at") < F.to_date(F.lit(cutoff)))
    return exclusion_pairs(keys, apps, jobs, users, led, staff)


def single_job_exclusions(global_id: str, applications: DataFrame, jobs: DataFrame, users: DataFrame,
                          ledger: DataFrame, staff: DataFrame) -> DataFrame:
    """The exclusion list of one posting given by its global ID, taken as an opaque literal.

    Unknown IDs give no rows. The literal filter reaches the job and ledger scans.
    """
    key = (jobs.filter(F.col("global_id") == F.lit(global_id))
           .select(F.col("global_id").alias("job_global_id")).distinct())
    hist = history_pairs(key, applications, jobs, users, ledger.filter(F.col("job_id") == F.lit(global_id)))
    # The key frame has at most one row, so pairing it with staff keeps staff only for a known ID.
    staff_for_key = key.crossJoin(staff_ids(staff))
    return hist.unionByName(staff_for_key).select("candidate_id").distinct()
