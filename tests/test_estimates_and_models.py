"""Tests for jobs without exact expected results: sketches, sampling and the two models."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import mean

import pyarrow.parquet as pq
import pytest

from duetally.functions.money import parse_amount
from duetally.models import anomalies, divergence
from duetally.plans import builder, reports, title_keys
from duetally.plans.runs import Run
from tests.support import sorted_tuples, values, write_inputs


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def test_approx_key_overlap_is_close_to_exact_overlap(spark, large):
    exact_by_creditor = {
        row.cod_credor: row for row in title_keys.key_overlap(spark, large).collect()
    }
    estimates = title_keys.approx_key_overlap(spark, large).collect()
    assert len(estimates) == 3
    for estimate in estimates:
        exact = exact_by_creditor[estimate.cod_credor]
        union_size = exact.creditor_keys + exact.only_agency
        assert estimate[:3] == exact[:3]
        assert estimate[3:6] == pytest.approx((*exact[3:5], union_size), rel=0.015)
        assert estimate.both_keys == pytest.approx(
            exact.both_keys, abs=0.03 * union_size
        )


def test_approx_quantiles_are_group_values_within_rank_tolerance(spark, large):
    titles_df = spark.read.parquet(f"{large}/agency_titles.parquet")
    groups = defaultdict(list)
    amounts_df = titles_df.select(
        "cod_credor", "cod_campanha", parse_amount("valor").alias("v")
    ).dropna()
    for creditor, campaign, amount in sorted_tuples(amounts_df):
        groups[creditor, campaign].append(amount)
    rows = reports.approx_amount_quantiles(spark, large).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = groups[row.cod_credor, row.cod_campanha]
        assert (row.titles, row.total) == (len(amounts), sum(amounts))
        tolerance = 0.002 * len(amounts) + 1
        for name, quantile in reports.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, small):
    def draw_sample(**options):
        return sorted_tuples(title_keys.key_sample_check(spark, small, **options))

    titles_df = spark.read.parquet(f"{small}/agency_titles.parquet")
    sample = draw_sample()
    assert len({row[0] for row in sample}) == 10
    assert {row[-1] for row in sample} == {titles_df.count()}
    assert (
        draw_sample(tables={"agency_titles": titles_df.repartition(7, "valor")})
        == sample
    )
    assert draw_sample(seed=1) != sample
    assert len(draw_sample(tables={"agency_titles": titles_df.limit(3)})) == 3
    ids = values(titles_df, "movimentacoes_id")
    relative_ranks = [
        bisect_left(ids, row[0]) / len(ids) for row in draw_sample(size=2000)
    ]
    assert mean(relative_ranks) == pytest.approx(0.5, abs=0.03)


def area_under_curve(predictions: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, label in predictions if not label)
    positives = [score for score, label in predictions if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return mean(doubled_ranks) / 2 / len(negatives)


def test_divergence_model_beats_per_kind_baseline_on_holdout(spark, large, tmp_path):
    predictions = divergence.divergence_prediction(
        spark, large, output_dir=tmp_path
    ).collect()
    run = Run(spark, large)
    examples = divergence.examples(
        builder.get_cleaned_ledger(run), builder.get_agency_titles(run)
    ).collect()
    train_labels, holdout = defaultdict(list), []
    for row in examples:
        if row.vencimento < date(2025, 1, 1):
            train_labels[row.kind].append(row.diverges)
        else:
            holdout.append(row)
    base_rates = {kind: mean(labels) for kind, labels in train_labels.items()}
    baseline_auc = area_under_curve(
        [(base_rates.get(row.kind, 0.1), row.diverges) for row in holdout]
    )
    assert {row.chave for row in predictions} == {row.chave for row in holdout}
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        area_under_curve([(row.score, row.diverges) for row in predictions])
        > baseline_auc + 0.02
    )

    model = divergence.load_model(spark, str(tmp_path))
    scored_df = divergence.add_divergence_score(
        divergence.features(builder.get_cleaned_ledger(run)), model
    )
    reloaded_scores = dict(sorted_tuples(scored_df, "chave", "score"))
    assert all(
        reloaded_scores[row.chave] == pytest.approx(row.score) for row in predictions
    )


def test_model_scores_after_stage_is_published_in_same_session(spark, tiny):
    builder.builder_treat(spark, tiny)
    assert divergence.divergence_prediction(spark, tiny).count() > 0


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def get_scores(holdout_amount):
        due_dates = {f"{n:02}": "1/1/2020" if n < 6 else "1/1/2025" for n in range(9)}
        title = {"numero_contrato": "1", "cpfcnpj_cliente": "1", "valor": "5"}
        inputs = write_inputs(
            tmp_path / holdout_amount,
            builder_ledger=[
                title | {"parcela": n, "vencimento": due}
                for n, due in due_dates.items()
            ],
            agency_titles=[
                {"parcela": f"1-{n}", "valor": holdout_amount if "2025" in due else "5"}
                for n, due in due_dates.items()
            ],
        )
        return sorted_tuples(
            divergence.divergence_prediction(spark, inputs), "chave", "score"
        )

    assert get_scores("5") == get_scores("9") == [("1-06", 0), ("1-07", 0), ("1-08", 0)]


def test_injected_anomalies_rank_high_with_expected_cause(spark, small, tmp_path):
    ledger = pq.read_table(f"{small}/builder_ledger.parquet").to_pylist()
    defaults = {
        "numero_contrato": "X",
        "cpfcnpj_cliente": "1",
        "vencimento": "10/05/2024",
        "data_cadastro": "10/01/2024",
        "valor": "800,00",
        "tipo_parcela": "PROSOLUTO",
    }
    injected = {
        "amount_in_contract": {"valor": "80.000,00"},
        "due_year": {"vencimento": "10/05/2204", "data_cadastro": "10/01/2204"},
        "kind": {"tipo_parcela": "BRINDE"},
    }
    overrides = injected | {str(i): {} for i in range(12)}
    ledger += [
        defaults | override | {"row_id": -i, "parcela": name}
        for i, (name, override) in enumerate(overrides.items(), 1)
    ]
    scores_df = anomalies.title_anomaly_scores(
        spark, write_inputs(tmp_path, builder_ledger=ledger)
    )
    ranked = sorted(scores_df.collect(), key=lambda row: row.rank)
    by_key = {row.chave: row for row in ranked}
    assert [row.rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    for cause in injected:
        assert (by_key[f"X-{cause}"].main_cause, by_key[f"X-{cause}"].review) == (
            cause,
            True,
        )
    assert by_key["X-0"].rank > len(ranked) / 2
    assert mean(row.review for row in ranked) <= 0.05
