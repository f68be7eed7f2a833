"""Re-identification risk: k-anonymity of quasi-identifier groups, step-wise
generalization, enumeration of unsalted hashes, and linkage to profiles.

Distinct-device counts are taken on raw ids: SHA-256 is injective on them, so
the counts equal those of the hashed ids, and hashing is spent only where a
hash is output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemask.functions import privacy as P
from telemask.session import scratch_path, shared_dir



def k_anonymity_report(a: DataFrame, k: int, qi: tuple[str, ...] = ("location", "sensorType", "model")) -> DataFrame:
    """Quasi-identifier groups holding fewer than ``k`` distinct devices, with
    their devices and readings. ``a`` holds the (masked) quasi-identifiers."""
    return (a.groupBy(*qi).agg(F.count_distinct("id").alias("devices"), F.count(F.lit(1)).alias("readings"))
            .filter(F.col("devices") < k))


def generalized_location(level: int, masked: Column) -> Column:
    """Location at a generalization level: 0 the masked location, 1 the text
    after its first ', ', 2 the text after its last ', ', 3 '*'. At levels 1
    and 2 a value without ', ' (or null) becomes '*'."""
    if level == 0:
        return masked
    if level == 1:
        return F.coalesce(F.when(F.instr(masked, ", ") > 0, P.after_first_separator(masked, ", ")), F.lit("*"))
    if level == 2:
        return P.after_last_separator(masked, ", ", "*")
    return F.lit("*")


def generalization_levels(cells: DataFrame, k: int, levels: int = 4) -> DataFrame:
    """Settle each (masked location ``l0``, sensorType) cell at the first level
    whose group of unsettled cells covers at least ``k`` distinct devices.

    ``cells`` holds distinct (l0, sensorType, id) triples. Returns one row per
    settled cell: l0, sensorType, level, location (the generalized value).
    Cells never settled are absent (suppressed).
    """
    shared_dir(cells.sparkSession)  # checkpoints below go to the shared folder
    unsettled = cells
    settled = None
    for level in range(levels):
        g = unsettled.withColumn("gen", generalized_location(level, F.col("l0")))
        sizes = (g.select("gen", "sensorType", "id").distinct()
                 .groupBy("gen", "sensorType").agg(F.count(F.lit(1)).alias("n")))
        cond = (F.col("g.gen").eqNullSafe(F.col("s.gen"))
                & F.col("g.sensorType").eqNullSafe(F.col("s.sensorType")))
        # Each level reads the previous level's result; a reliable checkpoint
        # (in the cluster's shared checkpoint folder) keeps the plan from
        # re-deriving every earlier level and survives executor loss.
        marked = (g.alias("g").join(sizes.alias("s"), cond, "inner")
                  .select("g.l0", "g.sensorType", "g.id", "g.gen", "s.n")).checkpoint()
        ok_cells = (marked.filter(F.col("n") >= k).select("l0", "sensorType", "gen").distinct()
                    .select("l0", "sensorType", F.lit(level).alias("level"), F.col("gen").alias("location")))
        settled = ok_cells if settled is None else settled.unionByName(ok_cells)
        unsettled = marked.filter(F.col("n") < k).select("l0", "sensorType", "id")
    return settled


def with_generalized_location(a: DataFrame, k: int) -> DataFrame:
    """The readings whose location could be settled, with all their columns: ``location`` is
    the generalized one and ``level`` says how far it went.

    ``a`` holds anonymized readings (masked location, raw or hashed id). The
    level search runs on distinct (location, type, device) triples, which is
    small next to the readings; the resulting cell mapping is joined back once.
    """
    cells = a.select(F.col("location").alias("l0"), "sensorType", "id").distinct()
    mapping = generalization_levels(cells, k)
    path = scratch_path(a.sparkSession, "location-levels")
    mapping.write.parquet(path)  # so that its size is known when the join is planned
    mapping = a.sparkSession.read.schema(mapping.schema).parquet(path).alias("m")
    r = a.alias("r")
    cond = F.col("r.location").eqNullSafe(F.col("m.l0")) & F.col("r.sensorType").eqNullSafe(F.col("m.sensorType"))
    return r.join(mapping, cond, "inner").select(
        *[F.col("m.location" if c == "location" else f"r.{c}").alias(c) for c in a.columns],
        F.col("m.level").cast("int").alias("level"))


def k_anonymity_generalize(a: DataFrame, k: int) -> DataFrame:
    """Each settled reading with its generalized location and level."""
    return with_generalized_location(a.select("id", "lastUpdated", "sensorType", "location"), k)


def serial_candidate(n: Column) -> Column:
    """'SN-' and n zero-padded to at least four digits."""
    digits = n.cast("string")
    return F.concat(F.lit("SN-"), F.when(n < 1000, F.lpad(digits, 4, "0")).otherwise(digits))


def hash_reversal_audit(spark: SparkSession, hashes: DataFrame, candidates: int) -> DataFrame:
    """Enumerate sequential candidates (sensor-n, SN-nnnn, user-n for n below
    ``candidates``), hash them, and report for each (field, hash) of
    ``hashes`` the candidate that produces it, or null.

    Candidates are generated and hashed in parallel by ``spark.range``; the
    join is on the 64-hex digest.
    """
    n = F.col("id")
    cand = spark.range(candidates).select(F.explode(F.array(
        F.struct(F.lit("id").alias("field"), F.concat(F.lit("sensor-"), n.cast("string")).alias("value")),
        F.struct(F.lit("serialNumber").alias("field"), serial_candidate(n).alias("value")),
        F.struct(F.lit("userId").alias("field"), F.concat(F.lit("user-"), n.cast("string")).alias("value")),
    )).alias("c")).select("c.field", "c.value")
    hashed = cand.select("field", P.pseudonymize("value").alias("hash"), F.col("value").alias("recovered"))
    found = hashed.join(hashes, ["field", "hash"], "left_semi")
    return hashes.join(found, ["field", "hash"], "left").select("field", "hash", "recovered")


def linkage_key(address: Column) -> Column:
    """Quasi-identifier of an address that survives location masking: the
    address with its first token replaced, as the reading policy masks it."""
    return P.mask_first_token(address)


def reidentification_linkage(a: DataFrame, owners: DataFrame) -> DataFrame:
    """Link anonymized owners to profiles through the masked address.

    For each (hashed owner, masked location) seen in the readings, count the
    profiles whose masked home address is the same: one candidate means the
    owner is re-identified. Because ids are unsalted hashes, the attacker (and
    this audit) can confirm a link by hashing the candidate's id. Profiles are
    reduced to one row per address key before the join, so a crowded address
    never multiplies rows.
    """
    keys = owners.filter(F.col("home_address").isNotNull()).groupBy(
        linkage_key(F.col("home_address")).alias("location")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("user_id").alias("first_candidate"))
    seen = a.filter(F.col("location").isNotNull()).select("userId", "location").distinct()
    linked = seen.join(keys, "location", "left").fillna(0, subset=["candidates"])
    unique = F.col("candidates") == 1
    return linked.select(
        "userId", "location", F.col("candidates").cast("bigint").alias("candidates"),
        F.when(unique, F.col("first_candidate")).alias("linked_user_id"),
        F.coalesce(unique & (P.pseudonymize("first_candidate") == F.col("userId")), F.lit(False)).alias("correct"),
        F.when(F.col("candidates") > 0, F.lit(1.0) / F.col("candidates")).otherwise(F.lit(0.0)).alias("risk"))


def _street_and_region(address: Column) -> list[Column]:
    """The text before the first ', ' of a masked address, and that after the last one (null if there is none)."""
    masked = P.mask_first_token(address)
    return [F.substring_index(masked, ", ", 1).alias("street"),
            F.when(F.instr(masked, ", ") > 0, F.substring_index(masked, ", ", -1)).alias("region")]


def linkage_by_region_and_type(readings: DataFrame, owners: DataFrame) -> DataFrame:
    """How well profiles name the users behind anonymized readings, per masked street, region, sensor type and model.

    ``users`` readings' owners, ``profiles`` with the same street and region, ``linked`` users who have one of
    these profiles, and ``risk``: the share of users named rightly if each is given one of the profiles at
    random. Users meet only their own profiles and profiles are counted beforehand, so no pair of a user and a
    stranger is ever made. Ids are compared raw: equal hashes mean equal ids.
    """
    group = ["street", "region", "sensorType", "model"]
    users = readings.select(*_street_and_region(F.col("location")), "sensorType", "model", "userId").distinct()
    profiles = owners.select(*_street_and_region(F.col("home_address"))[:1], F.col("region_code").alias("region"), "user_id")
    own = profiles.distinct().select("street", "region", F.col("user_id").alias("userId"), F.lit(True).alias("own"))
    linked = users.join(own, ["street", "region", "userId"], "left").groupBy(*group).agg(
        F.count("userId").alias("users"), F.count("own").alias("linked"))
    counted = profiles.groupBy("street", "region").agg(F.count("*").alias("profiles"))
    n = F.coalesce("profiles", F.lit(0))
    return linked.join(counted, ["street", "region"], "left").select(
        *group, "users", n.alias("profiles"), "linked",
        F.when((n > 0) & (F.col("users") > 0), F.col("linked") / (F.col("users") * n)).otherwise(0.0).alias("risk"))
