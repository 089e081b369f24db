"""Buyer jobs: the person and organization import sheets and buyer-link checks.

The sheets follow the buyer chain property -> application -> user ->
profile (and -> organization) with left joins, de-duplicate by grouping on
the raw detail columns (NULLs equal), then fill the import layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.text import digits_only, normalize_state
from parcelspark.operators.components import (
    connected_components, star_edges, with_component_sizes,
)
from parcelspark.operators.layouts import (
    ORGANIZATION_CLASS, ORGANIZATION_COLUMNS, PARTY_FUNCTION, PERSON_COLUMNS, apply_template,
    blank,
)
from parcelspark.operators.ordered import running_totals
from parcelspark.sources.tables import read_table

ADDRESS_FIELDS = ("mailing_address_line1", "mailing_address_line2", "mailing_address_city",
                  "mailing_address_state", "mailing_address_zip")


def join_buyers(properties: DataFrame, applications: DataFrame, users: DataFrame,
                profiles: DataFrame) -> DataFrame:
    """Sold properties with their application, user and the user's profiles
    (left joins; a property with no buyer link is skipped up front)."""
    p = properties.filter(F.col("buyer_application_id").isNotNull()).select("buyer_application_id")
    a = applications.select(F.col("id").alias("app_id"), F.col("user_id").alias("app_user_id"),
                            F.col("organization_id"))
    u = users.select(F.col("id").alias("u_id"), F.col("first_name").alias("u_first_name"),
                     F.col("last_name").alias("u_last_name"), F.col("email").alias("u_email"))
    pr = profiles.select(F.col("user_id").alias("pr_user_id"),
                         F.col("external_system_id").alias("pr_external_system_id"),
                         F.col("phone_number").alias("pr_phone_number"),
                         *[F.col(c).alias("pr_" + c) for c in ADDRESS_FIELDS])
    return (p.join(a, p.buyer_application_id == a.app_id, "left")
            .join(u, F.col("app_user_id") == u.u_id, "left")
            .join(pr, F.col("u_id") == pr.pr_user_id, "left"))


def individual_buyers(buyers: DataFrame) -> DataFrame:
    """Buyers without an organization (including dangling application links)."""
    return buyers.filter(F.col("organization_id").isNull())


PERSON_KEYS = ("u_first_name", "u_last_name", "u_email", "pr_external_system_id",
               "pr_mailing_address_line1", "pr_mailing_address_line2", "pr_mailing_address_city",
               "pr_mailing_address_state", "pr_mailing_address_zip", "pr_phone_number")


def dedupe_persons(buyers: DataFrame) -> DataFrame:
    """One row per distinct buyer detail tuple (grouping, NULLs equal)."""
    return buyers.select(*PERSON_KEYS).distinct()


def person_layout():
    blank_cols = {"party_number", "organization_external_system_id", "organization_party_number",
                  "update", "address_country", "address_county", "address_latitude",
                  "address_longitude", "middle", "prefix", "suffix", "tin", "title"}
    source = {
        "first_name": F.col("u_first_name"),
        "last_name": F.col("u_last_name"),
        "external_system_id": F.col("pr_external_system_id"),
        "address_address_1": F.col("pr_mailing_address_line1"),
        "address_city": F.col("pr_mailing_address_city"),
        "address_state": normalize_state(F.col("pr_mailing_address_state")),
        "address_postal_code": F.col("pr_mailing_address_zip"),
        "address_address_2": F.col("pr_mailing_address_line2"),
        "email": F.col("u_email"),
        "function": F.lit(PARTY_FUNCTION),
        "telephone": F.col("pr_phone_number"),
    }
    return [(c, blank() if c in blank_cols else source[c]) for c in PERSON_COLUMNS]


def person_import(inventory: DataFrame, applications: DataFrame, users: DataFrame,
                  profiles: DataFrame) -> DataFrame:
    """Individual buyers, de-duplicated, in the 24-column person layout."""
    buyers = individual_buyers(join_buyers(inventory, applications, users, profiles))
    return apply_template(dedupe_persons(buyers), person_layout())


def run_person_import(spark: SparkSession, root: str) -> DataFrame:
    return person_import(*(read_table(spark, root, t) for t in
                           ("inventory", "applications", "auth_users", "applicant_profiles")))


PERSON_IMPORT_SQL = """
SELECT u.first_name AS first_name, u.last_name AS last_name, '' AS party_number,
  pr.external_system_id AS external_system_id, '' AS organization_external_system_id,
  '' AS organization_party_number, '' AS update, pr.mailing_address_line1 AS address_address_1,
  pr.mailing_address_city AS address_city,
  CASE WHEN lower(pr.mailing_address_state) = 'indiana' THEN 'IN' ELSE pr.mailing_address_state END AS address_state,
  pr.mailing_address_zip AS address_postal_code, pr.mailing_address_line2 AS address_address_2,
  '' AS address_country, '' AS address_county, '' AS address_latitude, '' AS address_longitude,
  u.email AS email, 'Owner|Buyer' AS function, '' AS middle, '' AS prefix, '' AS suffix,
  pr.phone_number AS telephone, '' AS tin, '' AS title
FROM inventory p
LEFT JOIN applications a ON a.id = p.buyer_application_id
LEFT JOIN auth_users u ON u.id = a.user_id
LEFT JOIN applicant_profiles pr ON pr.user_id = u.id
WHERE p.buyer_application_id IS NOT NULL AND a.organization_id IS NULL
GROUP BY u.first_name, u.last_name, u.email, pr.external_system_id, pr.mailing_address_line1,
  pr.mailing_address_line2, pr.mailing_address_city, pr.mailing_address_state,
  pr.mailing_address_zip, pr.phone_number
"""


def join_buyer_organizations(properties: DataFrame, applications: DataFrame, users: DataFrame,
                             profiles: DataFrame, organizations: DataFrame) -> DataFrame:
    """Sold properties with application, user, profile and organization.

    The profile joins on the application's user id, so it matches even when
    the user row is missing.
    """
    p = properties.filter(F.col("buyer_application_id").isNotNull()).select("buyer_application_id")
    a = applications.select(F.col("id").alias("app_id"), F.col("user_id").alias("app_user_id"),
                            F.col("organization_id"))
    u = users.select(F.col("id").alias("u_id"), F.col("first_name").alias("u_first_name"),
                     F.col("last_name").alias("u_last_name"))
    pr = profiles.select(F.col("user_id").alias("pr_user_id"),
                         F.col("external_system_id").alias("pr_external_system_id"))
    o = organizations.select(F.col("id").alias("o_id"), F.col("name").alias("o_name"),
                             F.col("external_system_id").alias("o_external_system_id"),
                             F.col("email").alias("o_email"), F.col("phone_number").alias("o_phone_number"),
                             *[F.col(c).alias("o_" + c) for c in ADDRESS_FIELDS])
    return (p.join(a, p.buyer_application_id == a.app_id, "left")
            .join(u, F.col("app_user_id") == u.u_id, "left")
            .join(pr, F.col("app_user_id") == pr.pr_user_id, "left")
            .join(o, F.col("organization_id") == o.o_id, "left"))


def organization_buyers(buyers: DataFrame) -> DataFrame:
    """Rows whose organization has a name (empty text passes)."""
    return buyers.filter(F.col("o_name").isNotNull())


ORGANIZATION_KEYS = ("o_name", "o_external_system_id", "o_mailing_address_line1",
                     "o_mailing_address_line2", "o_mailing_address_city", "o_mailing_address_state",
                     "o_mailing_address_zip", "o_email", "o_phone_number", "u_first_name",
                     "u_last_name", "pr_external_system_id")


def dedupe_organizations(buyers: DataFrame) -> DataFrame:
    """One row per distinct organization/contact tuple, the profile's
    external id included as a hidden key."""
    return buyers.select(*ORGANIZATION_KEYS).distinct()


def organization_layout():
    blank_cols = {"party_number", "contact_external_system_id", "update", "address_country",
                  "address_county", "address_latitude", "address_longitude", "business_type",
                  "dba_name", "duns", "ein", "industry"}
    source = {
        "class": F.lit(ORGANIZATION_CLASS),
        "legal_name": F.col("o_name"),
        "contact_first_name": F.col("u_first_name"),
        "contact_last_name": F.col("u_last_name"),
        "external_system_id": F.col("o_external_system_id"),
        "address_address_1": F.col("o_mailing_address_line1"),
        "address_city": F.col("o_mailing_address_city"),
        "address_state": F.col("o_mailing_address_state"),
        "address_postal_code": F.col("o_mailing_address_zip"),
        "address_address_2": F.col("o_mailing_address_line2"),
        "email": F.col("o_email"),
        "function": F.lit(PARTY_FUNCTION),
        "telephone": F.col("o_phone_number"),
    }
    return [(c, blank() if c in blank_cols else source[c]) for c in ORGANIZATION_COLUMNS]


def sort_organizations(df: DataFrame) -> DataFrame:
    """Order by legal name in code-point order (ties open)."""
    return df.orderBy(F.col("legal_name").asc_nulls_last())


def organization_import(inventory: DataFrame, applications: DataFrame, users: DataFrame,
                        profiles: DataFrame, organizations: DataFrame) -> DataFrame:
    """Organization buyers with contacts, de-duplicated, sorted, 25 columns."""
    buyers = organization_buyers(join_buyer_organizations(
        inventory, applications, users, profiles, organizations))
    return sort_organizations(apply_template(dedupe_organizations(buyers), organization_layout()))


def run_organization_import(spark: SparkSession, root: str) -> DataFrame:
    return organization_import(*(read_table(spark, root, t) for t in
                                 ("inventory", "applications", "auth_users",
                                  "applicant_profiles", "organizations")))


ORGANIZATION_IMPORT_SQL = """
SELECT 'External' AS class, o.name AS legal_name, u.first_name AS contact_first_name,
  u.last_name AS contact_last_name, '' AS party_number, o.external_system_id AS external_system_id,
  '' AS contact_external_system_id, '' AS update, o.mailing_address_line1 AS address_address_1,
  o.mailing_address_city AS address_city, o.mailing_address_state AS address_state,
  o.mailing_address_zip AS address_postal_code, o.mailing_address_line2 AS address_address_2,
  '' AS address_country, '' AS address_county, '' AS address_latitude, '' AS address_longitude,
  '' AS business_type, '' AS dba_name, '' AS duns, '' AS ein, o.email AS email,
  'Owner|Buyer' AS function, '' AS industry, o.phone_number AS telephone
FROM inventory p
LEFT JOIN applications a ON a.id = p.buyer_application_id
LEFT JOIN auth_users u ON u.id = a.user_id
LEFT JOIN applicant_profiles pr ON pr.user_id = a.user_id
LEFT JOIN organizations o ON o.id = a.organization_id
WHERE o.name IS NOT NULL
GROUP BY o.name, o.external_system_id, o.mailing_address_line1, o.mailing_address_line2,
  o.mailing_address_city, o.mailing_address_state, o.mailing_address_zip, o.email, o.phone_number,
  u.first_name, u.last_name, pr.external_system_id
"""


def party_import(inventory: DataFrame, applications: DataFrame, users: DataFrame,
                 profiles: DataFrame, organizations: DataFrame) -> DataFrame:
    """Both buyer sheets as one frame tagged by ``sheet`` (Organization first,
    then Person), the shape the workbook export takes."""
    orgs = organization_import(inventory, applications, users, profiles, organizations)
    persons = person_import(inventory, applications, users, profiles)
    return (orgs.withColumn("sheet", F.lit("Organization"))
            .unionByName(persons.withColumn("sheet", F.lit("Person")), allowMissingColumns=True)
            .select("sheet", *ORGANIZATION_COLUMNS,
                    *[c for c in PERSON_COLUMNS if c not in ORGANIZATION_COLUMNS]))


def run_party_import(spark: SparkSession, root: str) -> DataFrame:
    return party_import(*(read_table(spark, root, t) for t in
                          ("inventory", "applications", "auth_users", "applicant_profiles",
                           "organizations")))


def unlisted_buyers(inventory: DataFrame, applications: DataFrame,
                    organizations: DataFrame) -> DataFrame:
    """Sold properties whose organization buyer is missing or unnamed."""
    p = inventory.filter(F.col("buyer_application_id").isNotNull()).select(
        F.col("id").alias("property_id"), "buyer_application_id")
    a = applications.filter(F.col("organization_id").isNotNull()).select(
        F.col("id").alias("buyer_application_id"), "organization_id")
    orgs = organizations.groupBy(F.col("id").alias("organization_id")).agg(
        F.max(F.col("name").isNotNull()).alias("_named"))
    out = p.join(a, "buyer_application_id").join(orgs, "organization_id", "left")
    return (out.filter(~F.coalesce(F.col("_named"), F.lit(False)))
            .select("property_id", "buyer_application_id", "organization_id",
                    F.when(F.col("_named").isNull(), "missing_organization")
                    .otherwise("unnamed_organization").alias("reason")))


def run_unlisted_buyers(spark: SparkSession, root: str) -> DataFrame:
    return unlisted_buyers(*(read_table(spark, root, t) for t in
                             ("inventory", "applications", "organizations")))


UNLISTED_BUYERS_SQL = """
SELECT p.id AS property_id, p.buyer_application_id, a.organization_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = a.organization_id)
       THEN 'missing_organization' ELSE 'unnamed_organization' END AS reason
FROM inventory p JOIN applications a ON a.id = p.buyer_application_id
WHERE a.organization_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = a.organization_id AND o.name IS NOT NULL)
"""


def organization_buyer_summary(inventory: DataFrame, applications: DataFrame,
                               organizations: DataFrame) -> DataFrame:
    """Properties won and asking prices totalled per buying organization.

    Aggregation is partial per task before the shuffle, so one organization
    holding a large share of all sales does not overload a single reducer.
    """
    p = inventory.filter(F.col("buyer_application_id").isNotNull()).select(
        "buyer_application_id", "askingPrice")
    a = applications.filter(F.col("organization_id").isNotNull()).select(
        F.col("id").alias("buyer_application_id"), "organization_id")
    price = F.col("askingPrice")
    per_org = p.join(a, "buyer_application_id").groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("properties"), F.count(price).alias("priced"),
        F.sum(price).cast("decimal(28,2)").alias("total_asking_price"))
    names = organizations.select(F.col("id").alias("organization_id"), "name")
    return (per_org.join(names, "organization_id", "left")
            .select("organization_id", "name", "properties", "priced", "total_asking_price"))


def run_organization_buyer_summary(spark: SparkSession, root: str) -> DataFrame:
    return organization_buyer_summary(*(read_table(spark, root, t) for t in
                                        ("inventory", "applications", "organizations")))


ORGANIZATION_BUYER_SUMMARY_SQL = """
SELECT s.organization_id, o.name, s.properties, s.priced, s.total_asking_price FROM (
  SELECT a.organization_id, count(*) AS properties, count(p.askingPrice) AS priced,
         CAST(sum(p.askingPrice) AS DECIMAL(28,2)) AS total_asking_price
  FROM inventory p JOIN applications a ON a.id = p.buyer_application_id
  WHERE a.organization_id IS NOT NULL GROUP BY a.organization_id) s
LEFT JOIN organizations o ON o.id = s.organization_id
"""


def users_with_many_profiles(profiles: DataFrame, users: DataFrame) -> DataFrame:
    """Users with two or more profiles, and whether the user still exists."""
    counts = profiles.groupBy("user_id").agg(F.count(F.lit(1)).alias("profiles")).filter(
        F.col("profiles") >= 2)
    known = users.select(F.col("id").alias("user_id")).distinct().withColumn("user_exists", F.lit(True))
    return (counts.join(known, "user_id", "left")
            .select("user_id", "profiles", F.coalesce("user_exists", F.lit(False)).alias("user_exists")))


def run_users_with_many_profiles(spark: SparkSession, root: str) -> DataFrame:
    return users_with_many_profiles(read_table(spark, root, "applicant_profiles"),
                                    read_table(spark, root, "auth_users"))


USERS_WITH_MANY_PROFILES_SQL = """
SELECT user_id, count(*) AS profiles,
       EXISTS (SELECT 1 FROM auth_users u WHERE u.id = pr.user_id) AS user_exists
FROM applicant_profiles pr GROUP BY user_id HAVING count(*) >= 2
"""


def dangling_buyer_links(inventory: DataFrame, applications: DataFrame, users: DataFrame,
                         organizations: DataFrame) -> DataFrame:
    """Buyer references that point to no row (three anti-joins)."""
    app_ids = applications.select(F.col("id").alias("_ref"))
    user_ids = users.select(F.col("id").alias("_ref"))
    org_ids = organizations.select(F.col("id").alias("_ref"))
    inv = (inventory.filter(F.col("buyer_application_id").isNotNull())
           .select(F.lit("inventory.buyer_application_id").alias("source"),
                   F.col("id").alias("row_id"), F.col("buyer_application_id").alias("missing_id"))
           .join(app_ids, F.col("missing_id") == F.col("_ref"), "left_anti"))
    app_user = (applications.filter(F.col("user_id").isNotNull())
                .select(F.lit("applications.user_id").alias("source"), F.col("id").alias("row_id"),
                        F.col("user_id").alias("missing_id"))
                .join(user_ids, F.col("missing_id") == F.col("_ref"), "left_anti"))
    app_org = (applications.filter(F.col("organization_id").isNotNull())
               .select(F.lit("applications.organization_id").alias("source"),
                       F.col("id").alias("row_id"), F.col("organization_id").alias("missing_id"))
               .join(org_ids, F.col("missing_id") == F.col("_ref"), "left_anti"))
    return inv.unionByName(app_user).unionByName(app_org)


def run_dangling_buyer_links(spark: SparkSession, root: str) -> DataFrame:
    return dangling_buyer_links(*(read_table(spark, root, t) for t in
                                  ("inventory", "applications", "auth_users", "organizations")))


DANGLING_BUYER_LINKS_SQL = """
SELECT 'inventory.buyer_application_id' AS source, id AS row_id, buyer_application_id AS missing_id
FROM inventory p WHERE buyer_application_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.id = p.buyer_application_id)
UNION ALL
SELECT 'applications.user_id', id, user_id FROM applications a
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM auth_users u WHERE u.id = a.user_id)
UNION ALL
SELECT 'applications.organization_id', id, organization_id FROM applications a
WHERE organization_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM organizations o WHERE o.id = a.organization_id)
"""


def identity_links(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Star edges between users sharing an email, a 10-digit phone or an external id."""
    email = users.select(F.col("id").alias("user_id"),
                         F.concat(F.lit("e:"), F.lower(F.trim("email"))).alias("key")).filter(
        F.col("key") != "e:")
    known = users.select(F.col("id").alias("user_id"))
    pr = profiles.join(known, "user_id", "left_semi")
    phone = pr.select("user_id", digits_only(F.col("phone_number")).alias("_d")).filter(
        F.length("_d") == 10).select("user_id", F.concat(F.lit("p:"), F.col("_d")).alias("key"))
    ext = pr.select("user_id", F.trim("external_system_id").alias("_x")).filter(
        F.col("_x") != "").select("user_id", F.concat(F.lit("x:"), F.col("_x")).alias("key"))
    keys = email.unionByName(phone).unionByName(ext)
    return star_edges(keys, "key", "user_id")


def buyer_identity_clusters(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Clusters of accounts that are probably one person (connected components)."""
    comps = connected_components(users.select(F.col("id")), identity_links(users, profiles), "id")
    return with_component_sizes(comps).select(
        F.col("id").alias("user_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"))


def run_buyer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return buyer_identity_clusters(read_table(spark, root, "auth_users"),
                                   read_table(spark, root, "applicant_profiles"))


def buyer_cluster_import_conflicts(inventory: DataFrame, applications: DataFrame, users: DataFrame,
                                   profiles: DataFrame) -> DataFrame:
    """Identity clusters with two or more accounts among the individual
    buyers whose rows disagree on mailing address or phone: one person who
    would be imported as several parties.

    Counts are distinct over the buyer rows of the cluster (address as the
    five mailing fields, NULLs equal).
    """
    buyers = individual_buyers(join_buyers(inventory, applications, users, profiles)).filter(
        F.col("u_id").isNotNull())
    address = F.struct(*[F.col("pr_" + c) for c in ADDRESS_FIELDS])
    rows = buyers.select(F.col("u_id").alias("user_id"), address.alias("_addr"),
                         F.col("pr_phone_number").alias("_phone")).distinct()
    clusters = buyer_identity_clusters(users, profiles).select("user_id", "cluster_id")
    j = rows.join(clusters, "user_id")
    per = j.groupBy("cluster_id").agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count_distinct(F.to_json("_addr")).alias("addresses"),
        (F.count_distinct("_phone") + F.max(F.col("_phone").isNull().cast("int"))).alias("phones"))
    return per.filter((F.col("accounts") >= 2) & ((F.col("addresses") > 1) | (F.col("phones") > 1)))


def run_buyer_cluster_import_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return buyer_cluster_import_conflicts(*(read_table(spark, root, t) for t in
                                            ("inventory", "applications", "auth_users", "applicant_profiles")))


def bare_name(name):
    """The letters, marks and digits of a name in lower case.  Both small
    sigmas become one, since lower-casing picks between them by position."""
    return F.translate(F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}\p{Nd}]", "")), "ς", "σ")


def organization_name_variants(inventory: DataFrame, applications: DataFrame, organizations: DataFrame,
                               service_parties: DataFrame) -> DataFrame:
    """Organizations on the import sheet or already held by the service whose
    names differ only in letter case, blanks or punctuation."""
    bought = applications.join(inventory.select(F.col("buyer_application_id").alias("id")), "id", "left_semi")
    on_sheet = organizations.join(bought.select(F.col("organization_id").alias("id")), "id", "left_semi")
    names = (on_sheet.select(F.lit("sheet").alias("source"), F.col("id").alias("record_id"), "name")
             .unionByName(service_parties.select(F.lit("service").alias("source"), F.col("party_id").alias("record_id"),
                                                 F.col("legal_name").alias("name")))
             .filter(F.col("name").isNotNull()).withColumn("_bare", bare_name(F.col("name"))))
    groups = (names.select("_bare", "name").distinct().groupBy("_bare")
              .agg(F.min("name").alias("group_name"), F.count(F.lit(1)).alias("group_names"))
              .filter(F.col("group_names") >= 2))
    return names.join(groups, "_bare").drop("_bare")


def run_organization_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return organization_name_variants(*(read_table(spark, root, t) for t in
                                        ("inventory", "applications", "organizations", "service_parties")))


ORGANIZATION_NAME_VARIANTS_SQL = """
WITH names AS (
  SELECT 'sheet' AS source, id AS record_id, name FROM organizations WHERE id IN (
    SELECT organization_id FROM applications WHERE id IN (SELECT buyer_application_id FROM inventory))
  UNION ALL SELECT 'service', party_id, legal_name FROM service_parties),
bare AS (
  SELECT *, replace(lower(regexp_replace(name, '[^\\p{L}\\p{M}\\p{Nd}]', '', 'g')), 'ς', 'σ') AS bare
  FROM names WHERE name IS NOT NULL)
SELECT source, record_id, name, min(name) OVER (PARTITION BY bare) AS group_name, group_names
FROM bare JOIN (SELECT bare, count(DISTINCT name) AS group_names FROM bare GROUP BY bare) USING (bare)
WHERE group_names >= 2
"""


PROPERTY_BUYER_PARTIES_SQL = """
WITH sold AS (
  SELECT p.id AS property_id, p.buyer_application_id, a.user_id, o.external_system_id AS org_external_id,
         CASE WHEN o.name IS NOT NULL THEN 'Organization' WHEN a.organization_id IS NULL THEN 'Person' END AS sheet
  FROM inventory p LEFT JOIN applications a ON a.id = p.buyer_application_id
  LEFT JOIN organizations o ON o.id = a.organization_id
  WHERE p.buyer_application_id IS NOT NULL)
SELECT DISTINCT property_id, buyer_application_id, sheet,
       CASE sheet WHEN 'Organization' THEN org_external_id WHEN 'Person' THEN pr.external_system_id END AS external_system_id
FROM sold LEFT JOIN auth_users u ON u.id = sold.user_id LEFT JOIN applicant_profiles pr ON pr.user_id = u.id
"""


def property_buyer_parties(properties: DataFrame, applications: DataFrame, users: DataFrame,
                           profiles: DataFrame, organizations: DataFrame) -> DataFrame:
    """Each sold property with the sheet its buyer was imported on and the buyer's
    external system id there; a buyer on neither sheet has neither.

    A user with several profiles was imported once for each, so the property can
    have several rows.
    """
    p = properties.filter("buyer_application_id IS NOT NULL").select(F.col("id").alias("property_id"), "buyer_application_id")
    a = applications.select(F.col("id").alias("buyer_application_id"), "user_id", "organization_id")
    o = organizations.select(F.col("id").alias("organization_id"), "name", F.col("external_system_id").alias("org_external_id"))
    sheet = F.when(F.col("name").isNotNull(), "Organization").when(F.col("organization_id").isNull(), "Person")
    sold = p.join(a, "buyer_application_id", "left").join(o, "organization_id", "left").withColumn("sheet", sheet)
    accounts = (users.select(F.col("id").alias("user_id")).join(profiles, "user_id")
                .select("user_id", F.col("external_system_id").alias("user_external_id")).distinct())
    # Only persons need their account: organizations, one of which holds many applications, skip that join.
    person = F.col("sheet").eqNullSafe("Person")
    persons = sold.filter(person).join(accounts, "user_id", "left").withColumn("external_system_id", F.col("user_external_id"))
    others = sold.filter(~person).withColumn("external_system_id", F.when(F.col("sheet") == "Organization", F.col("org_external_id")))
    columns = ("property_id", "buyer_application_id", "sheet", "external_system_id")
    return persons.select(*columns).unionByName(others.select(*columns))


def run_property_buyer_parties(spark: SparkSession, root: str) -> DataFrame:
    return property_buyer_parties(*(read_table(spark, root, t) for t in
                                    ("inventory", "applications", "auth_users", "applicant_profiles", "organizations")))


def applicant_purchase_history(applications: DataFrame, users: DataFrame, profiles: DataFrame,
                               inventory: DataFrame) -> DataFrame:
    """What the person behind each application had applied for and bought before it,
    through any of their accounts.

    A person is an identity cluster; an account that no longer exists is a person of
    its own.  Accounts are counted at their first application, so that all three
    figures are running totals over the person's applications.
    """
    clusters = buyer_identity_clusters(users, profiles).select("user_id", "cluster_id")
    first = applications.groupBy("user_id").agg(F.min(F.struct("created", "id")).alias("first")).select(
        F.col("first.id").alias("id"), F.lit(1).alias("_new_account"))
    won = inventory.groupBy(F.col("buyer_application_id").alias("id")).agg(F.count(F.lit(1)).alias("_won"))
    rows = (applications.select("id", "user_id", "created").join(clusters, "user_id", "left")
            .withColumn("cluster_id", F.coalesce("cluster_id", "user_id")).join(first, "id", "left").join(won, "id", "left"))
    totals = running_totals(rows, "cluster_id", ("created", "id"), {
        "earlier_applications": F.lit(1), "earlier_properties": F.col("_won"), "earlier_accounts": F.col("_new_account")})
    return totals.select(F.col("id").alias("application_id"), "user_id", "cluster_id",
                         "earlier_applications", "earlier_properties", "earlier_accounts")


def run_applicant_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    return applicant_purchase_history(*(read_table(spark, root, t) for t in
                                        ("applications", "auth_users", "applicant_profiles", "inventory")))


ORGANIZATION_PARTY_NUMBERS_SQL = """
WITH listed AS (
  SELECT id, name, external_system_id, nullif(external_system_id, '') AS external,
         nullif(replace(lower(regexp_replace(name, '[^\\p{L}\\p{M}\\p{Nd}]', '', 'g')), 'ς', 'σ'), '') AS bare
  FROM organizations WHERE name IS NOT NULL AND id IN (
    SELECT organization_id FROM applications WHERE id IN (SELECT buyer_application_id FROM inventory))),
held AS (
  SELECT party_id, nullif(external_system_id, '') AS external,
         replace(lower(regexp_replace(legal_name, '[^\\p{L}\\p{M}\\p{Nd}]', '', 'g')), 'ς', 'σ') AS bare FROM service_parties),
by_id AS (SELECT listed.id, party_id, 'id' AS match FROM listed JOIN held USING (external)),
by_name AS (SELECT listed.id, party_id, 'name' AS match FROM listed JOIN held ON held.external IS NULL AND held.bare = listed.bare
            WHERE listed.id NOT IN (SELECT id FROM by_id)),
matched AS (SELECT *, count(*) OVER (PARTITION BY party_id) AS claims FROM (FROM by_id UNION ALL FROM by_name))
SELECT listed.id AS organization_id, name AS legal_name, external_system_id, coalesce(min(match), 'none') AS match,
       count(party_id) AS parties, CASE WHEN count(party_id) = 1 AND min(claims) = 1 THEN min(party_id) END AS party_number
FROM listed LEFT JOIN matched ON matched.id = listed.id GROUP BY ALL
"""


def organization_party_numbers(inventory: DataFrame, applications: DataFrame, organizations: DataFrame,
                               service_parties: DataFrame) -> DataFrame:
    """The party that the service already holds for each organization buyer.

    Parties match by external system id, else, among those without one, by the
    name's letters, marks and digits.  A number is given only if it is the one match
    and belongs to no other organization.  Parties and organizations are counted
    by what they match on, so a name that many share never forms pairs.
    """
    bought = applications.join(inventory.select(F.col("buyer_application_id").alias("id")), "id", "left_semi")
    listed = organizations.filter("name IS NOT NULL").join(bought.select(F.col("organization_id").alias("id")), "id", "left_semi")

    external = F.nullif(F.col("external_system_id"), F.lit(""))

    def held(parties, value, match):
        """What parties match on, with their number and the smallest party id."""
        return parties.filter(value.isNotNull()).groupBy(value.alias(f"_{match}")).agg(
            F.count(F.lit(1)).alias(f"_{match}_parties"), F.min("party_id").alias(f"_{match}_party"))
    by_id = held(service_parties, external, "id")
    by_name = held(service_parties.filter(external.isNull()), F.nullif(bare_name(F.col("legal_name")), F.lit("")), "name")
    found = (listed.select("id", "name", "external_system_id", external.alias("_id"),
                           F.nullif(bare_name(F.col("name")), F.lit("")).alias("_name"))
             .join(by_id, "_id", "left").join(by_name, "_name", "left"))
    match = F.when(F.col("_id_parties").isNotNull(), "id").when(F.col("_name_parties").isNotNull(), "name").otherwise("none")
    found = found.withColumn("match", match).withColumns({
        "parties": F.when(match == "id", F.col("_id_parties")).when(match == "name", F.col("_name_parties")).otherwise(0),
        "_party": F.when(match == "id", F.col("_id_party")).when(match == "name", F.col("_name_party"))})
    claims = found.filter("parties = 1").groupBy("_party").agg(F.count(F.lit(1)).alias("_claims"))
    return found.join(claims, "_party", "left").select(
        F.col("id").alias("organization_id"), F.col("name").alias("legal_name"), "external_system_id", "match", "parties",
        F.when((F.col("parties") == 1) & (F.col("_claims") == 1), F.col("_party")).alias("party_number"))


def run_organization_party_numbers(spark: SparkSession, root: str) -> DataFrame:
    return organization_party_numbers(*(read_table(spark, root, t) for t in
                                        ("inventory", "applications", "organizations", "service_parties")))
