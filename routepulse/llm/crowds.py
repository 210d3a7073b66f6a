"""Links within groups of similar sets, for groups of any size.

A group of bounded size is settled by one task, which counts common items over lists of their
holders and returns no more links than it takes to join its components. A larger group is first
divided, without losing a link.

A group has a core: what more than half of its members hold. A member is then known by its
differences, the items that it holds beyond the core or lacks of it. With d differences and n
items, let its weight be d - c * n, where c = (100 - percent) / (100 + percent). Two sets are similar
enough exactly if their weights add up to no more than twice their common differences. So

* two members without a common difference that are linked are both linked with the member of
  least weight, and comparing every member with that one finds their connection;
* every other link needs common differences, the more the further a member is from the core, so
  most members far from it are ruled out. The others are grouped anew by their rarest
  differences, as many as it takes for any such pair to meet, and each group that still holds
  several components is treated likewise. At most half of a group share a difference, so groups
  at least halve each round.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm.common import stored
from routepulse.llm.components import merged


# Members and items of a group that one task settles: a few dozen megabytes and a second or two.
TASK_MEMBERS, TASK_ITEMS = 4096, 1 << 22


def differing(left: str, right: str) -> Column:
    """Items that only one of two sets holds."""
    return F.concat(F.array_except(left, right), F.array_except(right, left))


def split_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (group, id, ...) of the groups that hold several components, with their root."""
    placed = members.join(roots, "id")
    several = placed.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(placed.join(stored(several.select("group"), "split-groups"), "group", "left_semi"), "group-members")


def _around_core(members: DataFrame) -> DataFrame:
    """Restate ``items`` as differences from the group's core, itself a set of such items."""
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    held = members.select("group", F.explode("items").alias("item")).groupBy("group", "item").count()
    core = held.join(sizes, "group").where("2 * count > size").groupBy("group").agg(F.collect_list("item").alias("core"))
    both = members.join(stored(core, "group-cores"), "group", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    return both.withColumn("items", differing("items", "core")).drop("core")


def _from_core(row: np.ndarray, item: np.ndarray, members: int) -> tuple[np.ndarray, np.ndarray]:
    """The items of each member, by row, restated as differences from what most members hold."""
    core = np.flatnonzero(2 * np.bincount(item) > members)
    place = np.full(item.max(initial=-1) + 1, -1)
    place[core] = np.arange(len(core))
    common = place[item] >= 0
    held = np.zeros((members, len(core)), bool)
    held[row[common], place[item[common]]] = True
    without, lacked = np.nonzero(~held)
    row, item = np.append(row[~common], without), np.append(item[~common], core[lacked])
    by_row = np.argsort(row, kind="stable")
    return row[by_row], item[by_row]


def _settled(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all similar members of each group, which one task can hold."""

    def settle(group: pa.Table) -> pa.Table:
        ids, n, found = group["id"], group["n"].to_numpy(), ([], [])
        component = np.unique(np.array(group["root"]), return_inverse=True)[1]
        lists = pa.concat_arrays(group["items"].chunks)
        row = np.repeat(np.arange(len(n)), lists.value_lengths().to_numpy())
        row, item = _from_core(row, np.unique(lists.flatten().to_numpy(), return_inverse=True)[1], len(n))
        apart = np.bincount(row, minlength=len(n))
        ends = np.append(0, np.cumsum(apart))
        held_by = np.split(row[np.argsort(item, kind="stable")], np.cumsum(np.bincount(item))[:-1])
        for i in range(len(n)):
            theirs = [held_by[x] for x in item[ends[i] : ends[i + 1]]]
            common = np.bincount(np.concatenate(theirs), minlength=len(n)) if theirs else 0
            differences = apart[i] + apart - 2 * common
            near = (100 + percent) * differences <= (100 - percent) * (n[i] + n)
            for other in np.unique(component[near & (component != component[i])]):
                found[0].append(i)
                found[1].append(np.flatnonzero(near & (component == other))[0])
                component[component == other] = component[i]
            if (component == component[0]).all():
                break
        return pa.table({name: ids.take(pa.array(rows, pa.int64())) for name, rows in zip("ab", found)})

    id_type = dict(members.dtypes)["id"]
    return members.groupBy("group").applyInArrow(settle, f"a {id_type}, b {id_type}")


def link_crowds(
    members: DataFrame, roots: DataFrame, percent: int, task_members: int = TASK_MEMBERS, task_items: int = TASK_ITEMS
) -> DataFrame:
    """Merge the components of all members of a group whose sets have a similarity of ``percent``.

    ``members`` holds (group, id, root, n, items) of groups with several components: n is the size
    of a set, and items are what it has more or less than some one set, the same for the whole
    group. ``roots`` holds (id, root) of all sets. Returns new roots.
    """
    spare, scale = 100 - percent, 100 + percent
    fits = (F.col("members") <= task_members) & (F.col("all_items") <= task_items)
    while not members.isEmpty():
        sizes = members.groupBy("group").agg(F.count("*").alias("members"), F.sum(F.size("items")).alias("all_items"))
        sizes = stored(sizes.select("group", fits.alias("fits")), "group-sizes")
        links = _settled(members.join(sizes.where("fits"), "group", "left_semi"), percent)
        roots = merged(roots, stored(links, "confirmed-links"))
        members = members.join(sizes.where("not fits"), "group", "left_semi")
        if members.isEmpty():
            break

        weight = (scale * F.size("items") - spare * F.col("n")).alias("weight")
        members = stored(_around_core(members).select("group", "id", "n", "root", "items", weight), "differences")
        hubs = members.groupBy("group").agg(F.min(F.struct("weight", "id", "root", "items")).alias("hub"))
        pairs = members.join(stored(hubs, "group-hubs"), "group")
        common = F.size(F.array_intersect("items", "hub.items"))
        similar = F.col("weight") + F.col("hub.weight") <= 2 * scale * common
        links = pairs.where((F.col("root") != F.col("hub.root")) & similar).select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
        roots = merged(roots, stored(links.distinct(), "confirmed-links"))
        members = split_groups(_regrouped(split_groups(members.drop("root"), roots), percent), roots)
    return roots


def _regrouped(members: DataFrame, percent: int) -> DataFrame:
    """Group members by their rarest differences, so that all pairs that need common ones meet."""
    least = members.groupBy("group").agg(F.min("weight").alias("least"))
    single = members.select("group", "id", "root", F.explode("items").alias("item"))
    shared = single.groupBy("group", "item").agg(F.count("*").alias("holders"), F.min("root").alias("low"), F.max("root").alias("high"))
    # Items held within one component are in common with no member of another.
    shared = stored(shared.where("low != high").select("group", "item", "holders"), "shared-differences")
    rarest = F.sort_array(F.collect_list(F.struct("holders", "item"))).alias("rarest")
    own = single.join(shared, ["group", "item"]).groupBy("group", "id").agg(rarest)
    # Common differences that any link needs: for the weights, and as a partner has not many fewer.
    by_weight = (F.col("weight") + F.col("least")) / (2 * (100 + percent))
    by_size = (percent * F.size("items") - (100 - percent) * F.col("n")) / percent
    needed = F.greatest(F.lit(1), F.ceil(by_weight), F.ceil(by_size))
    taken = F.greatest(F.lit(0), F.size("rarest") - needed + 1).cast("int")
    placed = members.join(own, ["group", "id"]).join(least, "group").withColumn("rarest", F.slice("rarest", F.lit(1), taken))
    again = placed.select(F.explode("rarest.item").alias("item"), "group", "id", "n", "items")
    again = stored(again.withColumn("group", F.xxhash64("group", "item")).drop("item"), "regrouped-members")
    # Differences often come together; of groups with the same members one is enough.
    mark = F.xxhash64("id")
    alike = again.groupBy("group").agg(F.count("*").alias("size"), F.bit_xor(mark).alias("mark"), F.sum(mark % (1 << 40)).alias("sum"))
    chosen = alike.where("size > 1").groupBy("size", "mark", "sum").agg(F.min("group").alias("group"))
    return again.join(stored(chosen.select("group"), "chosen-groups"), "group", "left_semi")
