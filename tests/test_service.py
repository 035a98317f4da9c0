from __future__ import annotations

from collections import defaultdict
from datetime import date
from random import Random

import pytest

from sobremesa import plans, service
from sobremesa.service.email_claims import find_rejected_claims
from sobremesa.sources import Store
from sobremesa.sources.locations import Journal
from sobremesa.sources.schemas import OPERATIONAL_TABLES, create_small_dataframe
from sobremesa.sources.working import WorkingTables
from tests.outages import Outage, inject_failure, inject_failure_before_commit
from tests.tables import NOON, at, rows
from tests.writes import recorded_writes, count_scans

ORDER_PAYLOAD = {"items": [{"menu_id": 1, "cantidad": 2}]}
ORDER = {
    "kind": "create_order",
    "usuario_id": 1,
    "restaurante_id": 1,
    "body": ORDER_PAYLOAD,
}


def test_order_intake_is_idempotent_across_failures_and_reruns(spark, source, output):
    def make_source(*requests):
        return source(
            users=[{}],
            restaurants=[{}],
            menus=[{}],
            food_orders=[{"id": 7}],
            api_requests=list(requests),
        )

    unknown_user_order = ORDER | {"usuario_id": 9}
    with inject_failure(Journal, "append"), pytest.raises(Outage):
        service.order_intake(spark, make_source(ORDER, unknown_user_order), output)
    extended_source_dir = make_source(
        ORDER, unknown_user_order, ORDER | {"received_at": at(hours=-1)}
    )
    for _ in range(2):
        verdicts = rows(
            service.order_intake(spark, extended_source_dir, output),
            "request_id",
            "verdict",
            "pedido_id",
        )
        assert verdicts == [
            (1, "accepted", 8),
            (2, "not_customer", None),
            (3, "accepted", 9),
        ]

    tables = WorkingTables(spark, extended_source_dir, output)
    assert rows(tables["food_orders"], "id") == [(7,), (8,), (9,)]
    inserted_df = tables["food_orders"].where("id = 8")
    assert rows(
        inserted_df, "items", "total", "estado", "tipo_entrega", "fecha_creacion"
    ) == [('[{"menu_id":1,"cantidad":2}]', 21.6, "PENDIENTE", "RECOGIDA", NOON)]
    assert rows(
        tables.store.read("rejected_requests/create_order"), "request_id", "verdict"
    ) == [(2, "not_customer")]


def test_jobs_sharing_an_output_see_earlier_writes(spark, source, output):
    signup = {
        "kind": "create_user",
        "body": {"email": "new@x.invalid", "nombre": "Nueva"},
    }
    deactivation = {
        "kind": "deactivate_user",
        "usuario_id": 2,
        "target_user_id": 2,
        "received_at": at(hours=1),
    }
    source_dir = source(
        users=[{}],
        api_requests=[
            signup,
            signup,
            deactivation,
            deactivation | {"target_user_id": 1},
        ],
    )
    verdicts_df = service.user_signups(spark, source_dir, output)
    assert rows(verdicts_df) == [
        (1, "accepted", 2, "CLIENTE"),
        (2, "email_taken", 2, None),
    ]
    for _ in range(2):
        users_df = service.user_deactivations(spark, source_dir, output)
        assert rows(users_df) == [(1, True, 0, None), (2, False, 1, at(hours=1))]
    assert rows(
        Store(spark, output).read("rejected_requests/deactivate_user"), "verdict"
    ) == [("not_allowed",)]


@pytest.mark.parametrize(
    "job",
    [service.user_signups, service.restaurant_registrations, service.order_intake],
)
def test_intake_scans_request_log_once(spark, empty, job):
    with recorded_writes() as writes:
        assert rows(job(spark, empty)) == []
    assert count_scans(writes, "api_requests") == 1


def test_signups_handle_nulls_and_duplicates_in_requests_and_users(spark, source):
    signups = [
        {"kind": "create_user", "body": {"email": email, "nombre": "Nueva"}}
        for email in [*"aabcc", None]
    ]
    signups += [
        signups[3] | {"request_id": 4},
        {"kind": "create_user", "body": {"email": "a"}},
    ]
    users = [
        {"id": uid, "email": email}
        for uid, email in ((5, "a"), (2, "a"), (2, "a"), (None, "b"), (7, None))
    ]
    verdicts_df = service.user_signups(spark, source(users=users, api_requests=signups))
    assert rows(verdicts_df, "request_id", "verdict", "usuario_id") == [
        (1, "email_taken", 2),
        (2, "email_taken", 2),
        (3, "accepted", None),
        (4, "accepted", 8),
        (5, "email_taken", 8),
        (6, "invalid", None),
        (8, "invalid", None),
    ]


def test_append_skips_only_previously_appended_ids(spark, source, empty, output):
    tables = WorkingTables(spark, empty, output)
    for ids in ([3, 5], [], [None], [3, 4, 4, 5], [1, 5]):
        tables.append(
            "menus",
            WorkingTables(spark, source(menus=[{"id": menu_id} for menu_id in ids]))[
                "menus"
            ],
        )
    assert rows(tables["menus"], "id") == [(None,), (1,), (3,), (4,), (4,), (5,)]


def test_reservation_table_allocation_matches_sequential_processing(spark, source):
    rng, capacities = Random(11), [120, 5, 1]

    def random_restaurant_day():
        return rng.choice([1, 1, 2, 3]), date(2025, 4, rng.choice([1, 1, 1, 2]))

    existing = [
        (*random_restaurant_day(), rng.choice([None, 0, 500, *range(1, 60)]))
        for _ in range(14)
    ]
    requests = [
        (at(minutes=rng.randint(0, 5)), n, *random_restaurant_day())
        for n in range(1, 401)
    ]
    allocations, expected = defaultdict(list), {}
    for restaurant_id, day, table in existing:
        allocations[restaurant_id, day].append(table)
    for _, request_id, restaurant_id, day in sorted(requests):
        occupied = allocations[restaurant_id, day]
        if len(occupied) < capacities[restaurant_id - 1]:
            occupied.append(min(set(range(1, 999)) - set(occupied)))
            expected[request_id] = (occupied[-1], len(existing) + len(expected) + 1)

    booking = {"kind": "create_reservation", "usuario_id": 1}
    body = {"hora": "20:00:00", "cantidad_personas": 2}
    source_dir = source(
        users=[{}],
        restaurants=[{"total_mesas": capacity} for capacity in capacities],
        reservations=[
            {"restaurante_id": r, "fecha": day, "numero_mesa": table}
            for r, day, table in existing
        ],
        api_requests=[
            booking
            | {
                "received_at": received_at,
                "restaurante_id": r,
                "body": body | {"fecha": day},
            }
            for received_at, _, r, day in requests
        ],
    )
    assert rows(service.reservation_intake(spark, source_dir)) == [
        (n, "accepted", *expected[n]) if n in expected else (n, "full", None, None)
        for n in range(1, 401)
    ]


def test_replayed_patch_does_not_undo_later_cancellation(spark, source, output):
    ids = {"usuario_id": 1, "reserva_id": 1}
    patch = ids | {
        "kind": "update_reservation",
        "sent": ["estado", "notas"],
        "body": {"estado": "reservada"},
    }
    cancel = ids | {"kind": "cancel_reservation", "received_at": at(hours=2)}
    source_dir = source(
        users=[{}],
        reservations=[{"notas": "terraza", "numero_mesa": 4}],
        api_requests=[patch, cancel],
    )
    service.reservation_patches(spark, source_dir, output)
    assert rows(service.reservation_cancellations(spark, source_dir, output)) == [
        (2, 1, "cancelled", 4)
    ]
    assert rows(service.reservation_patches(spark, source_dir, output)) == [
        (1, "cancelada", 4, None, 1, at(hours=2))
    ]


def test_interrupted_cascade_delete_leaves_no_orphans_and_completes_on_rerun(
    spark, source, output
):
    child_rows = [{}, {"restaurante_id": 2}]
    source_dir = source(
        users=[{"rol": "ADMIN"}],
        restaurants=[{}, {}],
        **dict.fromkeys(["menus", "reservations", "food_orders"], child_rows),
        api_requests=[
            {"kind": "delete_restaurant", "usuario_id": 1, "restaurante_id": 1}
        ],
    )
    tables = WorkingTables(spark, source_dir, output)
    names = ["food_orders", "menus", "reservations", "restaurants"]
    with inject_failure_before_commit(), pytest.raises(Outage):
        service.restaurant_cascade_delete(spark, source_dir, output)
    assert [tables[name].count() for name in names] == [2] * 4

    for _ in range(2):
        assert rows(service.restaurant_cascade_delete(spark, source_dir, output)) == [
            (name, 1, 1) for name in names
        ]
    assert [rows(tables[name], "id") for name in names] == [[(2,)]] * 4


def test_change_feed_upsert_is_idempotent(spark, source, output):
    newer = {
        "fecha_actualizacion": at(hours=1),
        "fecha_creacion": at(days=-9),
        "total": 1.0,
    }
    changes = [
        newer | {"pedido_id": 1, "op": "update"},
        newer | {"pedido_id": 2, "op": "delete"},
        {"pedido_id": 3, "op": "delete"},
        newer | {"pedido_id": 4, "op": "update"},
        {"pedido_id": 4, "op": "insert"},
    ]
    source_dir = source(food_orders=[{}, {}, {}], order_changes=changes)
    columns = ("id", "total", "fecha_creacion")
    first_run = rows(service.orders_upsert(spark, source_dir, output), *columns)
    assert first_run == [(1, 1.0, NOON), (3, 10.8, NOON), (4, 1.0, at(days=-9))]
    counts = Store(spark, output).read_report("orders_upsert")
    assert counts == {
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "stale": 1,
        "absent": 0,
    }
    assert (
        rows(
            service.orders_upsert(spark, source_dir, output).where("outcome = 'kept'"),
            *columns,
        )
        == first_run
    )


def change(user_id: int, email: str) -> dict:
    ids = {"usuario_id": user_id, "target_user_id": user_id}
    return ids | {"kind": "update_user", "sent": ["email"], "body": {"email": email}}


def test_available_email_is_assigned_to_first_requester(spark, source):
    requests = [
        change(1, "free"),
        change(2, "free"),
        change(1, "free"),
        change(3, "b"),
        change(3, "c"),
    ]
    source_dir = source(
        users=[{"email": email} for email in "abc"], service_calls=requests
    )
    users_df = service.user_patches(spark, source_dir)
    assert rows(users_df, "id", "email", "patches") == [
        (1, "free", 2),
        (2, "b", 0),
        (3, "c", 1),
    ]


def test_email_becomes_available_once_released(spark, source):
    early_claim = change(3, "a")
    late_claim = change(1, "a")
    direct_swap = [change(3, "d"), change(4, "c")]
    requests = [
        early_claim,
        change(1, "new"),
        change(2, "a"),
        late_claim,
        change(1, "b"),
        *direct_swap,
    ]
    users_df = service.user_patches(
        spark,
        source(users=[{"email": email} for email in "abcd"], service_calls=requests),
    )
    assert rows(users_df, "id", "email", "patches") == [
        (1, "b", 2),
        (2, "a", 1),
        (3, "c", 0),
        (4, "d", 0),
    ]


@pytest.mark.parametrize("slice_size", [1000, 50])
def test_email_conflict_resolution_matches_sequential_processing(spark, slice_size):
    rng = Random(11)
    emails = [f"e{n}" for n in range(40)]
    email_by_id = {row_id: rng.choice(emails) for row_id in range(30)}
    claims = [
        (request_id, rng.randrange(30), rng.choice(emails)) for request_id in range(300)
    ]
    rejected_df = find_rejected_claims(
        create_small_dataframe(spark, claims, "request_id long, id long, email string"),
        create_small_dataframe(
            spark, list(email_by_id.items()), "id long, email string"
        ),
        ["request_id"],
        slice_size=slice_size,
    )
    expected_rejections = []
    for request_id, row_id, email in claims:
        if email_by_id[row_id] != email and email in email_by_id.values():
            expected_rejections.append((request_id,))
        else:
            email_by_id[row_id] = email
    assert (
        rows(rejected_df) == expected_rejections and 50 < len(expected_rejections) < 250
    )


def test_only_admin_can_patch_account_active_flag(spark, source, output):
    def patch(caller_id, target_id, active):
        call = {
            "kind": "update_user",
            "usuario_id": caller_id,
            "target_user_id": target_id,
        }
        return call | {"sent": ["activo"], "body": {"activo": active}}

    users = [
        {"email": "a", "rol": "ADMIN"},
        {"email": "b", "activo": False},
        {"email": "c"},
    ]
    calls = [
        patch(2, 2, True),
        patch(3, 2, True),
        patch(1, 2, True),
        patch(1, 3, False),
        patch(3, 3, True),
    ]
    patched_df = service.user_patches(
        spark, source(users=users, service_calls=calls), output
    )
    assert rows(patched_df, "id", "activo") == [(1, True), (2, True), (3, False)]
    rejected_df = Store(spark, output).read("rejected_requests/update_user")
    assert rows(rejected_df, "request_id", "verdict") == [
        (1, "not_admin"),
        (2, "not_allowed"),
    ]


@pytest.mark.parametrize(
    ("table", "refusal"), [("user", "not_allowed"), ("restaurant", "not_owner")]
)
def test_patches_enforce_permissions_and_email_uniqueness(
    spark, sample, output, table, refusal
):
    getattr(service, f"{table}_patches")(spark, sample, output)
    verdicts = rows(Store(spark, output).read(f"verdicts/update_{table}"), "verdict")
    assert {("accepted",), ("email_taken",), (refusal,)} <= set(verdicts)


def test_lookups_report_found_not_found_and_empty_statuses(spark, source):
    calls = [{"kind": "get_menu", "menu_id": menu_id} for menu_id in (2, 2, 9, None)]
    calls += [
        {"kind": "list_menus", "restaurante_id": restaurant_id}
        for restaurant_id in (7, 8, 0, None)
    ]
    calls += [
        {"kind": "find_user", "body": body}
        for body in ({"email": "b"}, {"email": "B"}, None)
    ]
    users = [{"email": email} for email in "abb"]
    source_dir = source(
        users=users, menus=[{}, {"restaurante_id": 7}], service_calls=calls
    )
    dishes_df = service.menu_lookups(spark, source_dir)
    assert rows(
        dishes_df, "kind", "lookup_id", "position", "status", "requests", "menu_id"
    ) == [
        ("get_menu", None, 0, "not_found", 1, None),
        ("get_menu", 2, 1, "found", 2, 2),
        ("get_menu", 9, 0, "not_found", 1, None),
        ("list_menus", None, 1, "found", 2, 1),
        ("list_menus", None, 2, "found", 2, 2),
        ("list_menus", 7, 1, "found", 1, 2),
        ("list_menus", 8, 0, "empty", 1, None),
    ]
    accounts = rows(
        service.user_lookups(spark, source_dir), "request_id", "status", "usuario_id"
    )
    assert accounts == [
        (9, "found", 2),
        (10, "not_found", None),
        (11, "not_found", None),
    ]


def test_truncating_working_tables_is_atomic_and_resets_ids(spark, source, output):
    signup = {
        "kind": "create_user",
        "body": {"email": "a@x.invalid", "nombre": "Nueva"},
    }
    source_dir = source(
        **dict.fromkeys(OPERATIONAL_TABLES, [{"id": 5}]), api_requests=[signup]
    )
    assert rows(service.working_tables_empty(spark, source_dir, output)) == []
    service.working_tables_load(spark, source_dir, output)
    with inject_failure_before_commit(), pytest.raises(Outage):
        service.working_tables_empty(spark, source_dir, output)
    assert list(map(Store(spark, output).count, OPERATIONAL_TABLES)) == [1] * 5
    for _ in range(2):
        assert dict(
            rows(service.working_tables_empty(spark, source_dir, output))
        ) == dict.fromkeys(OPERATIONAL_TABLES, 0)
    assert rows(service.user_signups(spark, source_dir, output)) == [
        (1, "accepted", 1, "CLIENTE")
    ]


def test_resumed_backlog_steps_see_earlier_writes_and_apply_once(spark, source, output):
    booking = {"fecha": date(2025, 3, 10), "hora": "20:00:00", "cantidad_personas": 2}
    requests = [
        ORDER | {"usuario_id": 3},
        ORDER | {"usuario_id": 4},
        {
            "kind": "create_reservation",
            "usuario_id": 3,
            "restaurante_id": 1,
            "body": booking,
        },
        {"kind": "cancel_reservation", "usuario_id": 2, "reserva_id": 1},
        {
            "kind": "update_menu",
            "usuario_id": 1,
            "menu_id": 1,
            "sent": ["precio"],
            "body": {"precio": 5.0},
        },
        {
            "kind": "create_user",
            "body": {"email": "new@x.invalid", "nombre": "Nueva"},
            "received_at": at(days=1),
        },
    ]
    source_dir = source(
        users=[{"rol": "ADMIN"}, {}],
        restaurants=[{"total_mesas": 1}],
        menus=[{}],
        reservations=[{"usuario_id": 2, "numero_mesa": 1}],
        api_requests=requests,
    )
    with inject_failure(service.orders, "_add_orders"), pytest.raises(Outage):
        plans.request_backlog_apply(spark, source_dir, output, retries=0)
    with inject_failure(service.accounts, "_judge_signups"):
        outcomes_df = plans.request_backlog_apply(spark, source_dir, output, retries=0)
    assert rows(outcomes_df) == [
        (1, "user_signups", 6, True, 3, None, None),
        (7, "menu_patches", 5, True, None, None, None),
        (8, "reservation_cancellations", 4, True, None, None, None),
        (10, "reservation_intake", 3, True, 2, None, 1),
        (11, "order_intake", 1, True, 1, 10.8, None),
        (11, "order_intake", 2, False, None, None, None),
    ]
    store = Store(spark, output)
    assert list(map(store.count, OPERATIONAL_TABLES)) == [3, 1, 1, 2, 1]
    assert rows(store.read("rejected_backlog")) == [
        (11, "order_intake", 2, "not_customer")
    ]
