"""Scoring recipes: feature matrix, class-weighted boosted trees, validation, blend and score file.

Every recipe follows the same leakage rule: statistics for validation rows
come from earlier periods (or other folds) only.  Independent fits (seeds,
families, folds) run side by side from driver threads over one checkpointed
feature matrix.  Validation metrics are logged and returned with the scores.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.functions import ledger as L
from walletguard.operators import encoders as E
from walletguard.operators.cleaning import clip_scores
from walletguard.operators.ordering import seeded_positions
from walletguard.operators.scores import assert_valid_submission, average_precision, rank_blend
from walletguard.operators.splits import stratified_folds, stratified_holdout
from walletguard.plans import boosting as B
from walletguard.plans import matrices as M
from walletguard.plans import pipeline as P
from walletguard.plans import resumable as R
from walletguard.plans.common import train_test
from walletguard.session import materialise, scratch_path
from walletguard.sources import schema as S
from walletguard.sources import tables
from walletguard.sources.sinks import write_submission

log = logging.getLogger("walletguard.models")

SEEDS = (42, 123, 777, 2024, 8888)
SIGNAL_SEEDS = SEEDS + (1337, 9999)
REFIT_SCALE = 105 / 90


@dataclass
class RecipeResult:
    """Scores of a recipe and the validation figures it reports."""

    scores: DataFrame
    metrics: dict = field(default_factory=dict)


def scored_average_precision(scored: DataFrame, score: str = "score", label: str = S.LABEL) -> float | None:
    lab = scored.select(F.col(score).alias("score"), F.col(label).cast("int").alias("label"))
    return average_precision(lab, by=[]).first()["average_precision"]


def _submit(spark: SparkSession, folder: str, scores: DataFrame, out_path: str | None = None) -> DataFrame:
    """Validate the (id, target) scores against the test table and template, then write them."""
    sub = scores.select(S.ID, S.TARGET)
    assert_valid_submission(sub, tables.read_test(spark, folder), tables.read_template(spark, folder))
    path = out_path or scratch_path(spark, "submission") + "/submission.csv"
    write_submission(sub, path)
    log.info("score file written to %s", path)
    return sub


def _matrix(df: DataFrame) -> DataFrame:
    return materialise(df)


def _family(name: str, overrides: dict | None) -> B.Preset:
    """A preset, with fields replaced by `overrides` (used to run the recipes' machinery quickly in tests)."""
    return B.preset(name, **(overrides or {}))


# ----------------------------------------------------------- single model

FIXED_ROUNDS = 300


def fit_and_score_booster(spark: SparkSession, folder: str, seed: int = 42, rounds: int = FIXED_ROUNDS,
                          overrides: dict | None = None) -> DataFrame:
    """One class-weighted booster fitted on periods 0-89 for a fixed number of rounds; validation scores."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test).where(F.col("split").isin("fit", "valid")))
    fit, valid = m.where(F.col("split") == "fit"), m.where(F.col("split") == "valid")
    booster = R.Booster(fit, M.LEDGER_FEATURES, _family("leafwise_seeded", overrides), seed, B.positive_weight(fit))
    return R.score(booster.grow(rounds), valid)


def early_stopping_curve(spark: SparkSession, folder: str, seed: int = 42,
                         overrides: dict | None = None) -> R.Stopped:
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test).where(F.col("split").isin("fit", "valid")))
    fit, valid = m.where(F.col("split") == "fit"), m.where(F.col("split") == "valid")
    return R.stop_early(R.Booster(fit, M.LEDGER_FEATURES, _family("leafwise_seeded", overrides), seed,
                                  B.positive_weight(fit)), valid)


def early_stopping_round(spark: SparkSession, folder: str, seed: int = 42, overrides: dict | None = None) -> DataFrame:
    """Validation AP of the model truncated to each round, up to `patience` rounds after the best."""
    res = early_stopping_curve(spark, folder, seed, overrides)
    log.info("best round %d", res.best)
    rows = [(int(r), v, int(r) == res.best) for r, v in res.rounds]
    return spark.createDataFrame(rows, "round int, ap double, is_best boolean")


def refit_full_and_score(spark: SparkSession, folder: str, seed: int = 42, overrides: dict | None = None) -> DataFrame:
    """Refit on all labelled rows with floor(best · 105 / 90) rounds (fit-period class weight); test scores."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test))
    fit, valid = m.where(F.col("split") == "fit"), m.where(F.col("split") == "valid")
    family = _family("leafwise_seeded", overrides)
    weight = B.positive_weight(fit)
    again = R.Booster(m.where(F.col("split") == "refit"), M.LEDGER_FEATURES, family, seed, weight)
    res = R.stop_early(R.Booster(fit, M.LEDGER_FEATURES, family, seed, weight), valid, refit=again)
    rounds = B.refit_rounds(res.best, REFIT_SCALE, 1)
    model = again.grow_to(rounds)
    scored = R.score(model, m.where(F.col("split") == "test"), out=S.TARGET)
    return scored.withColumn("refit_rounds", F.lit(rounds).cast("int"))


# ----------------------------------------------------------- ensembles

@dataclass(frozen=True)
class Family:
    label: str
    preset: B.Preset
    refit_floor: int = 1


def seed_families(overrides: dict | None = None) -> tuple[Family, Family]:
    """Leaf-wise primary and sampled depth-6 secondary, both stopped by AP with patience 150."""
    return (Family("primary", _family("leafwise_seeded", overrides)),
            Family("secondary", _family("depth6_sampled", overrides)))


def signal_families(overrides: dict | None = None) -> tuple[Family, Family]:
    """As `seed_families`, but the secondary stops on log-loss (patience 200); refits use at least 100 rounds."""
    return (Family("primary", _family("leafwise_seeded", overrides), 100),
            Family("secondary", _family("depth6_sampled_logloss", overrides), 100))


def seed_ensemble(matrix: DataFrame, features: list[str], families=None, seeds=SEEDS,
                  parallelism: int = 16, journal: str | None = None) -> tuple[DataFrame, dict]:
    """Per (family, seed): stop early on 'valid', refit on 'refit' with scaled rounds, score.

    Returns the long score table (model_family, seed, split, id, score) and
    the validation AP and best round of every model.  `journal` is a folder that
    keeps every model's trees: a run that was stopped goes on from there when it is
    started again on the same rows, and returns the same scores.
    """
    families = families or seed_families()
    fit, valid = matrix.where(F.col("split") == "fit"), matrix.where(F.col("split") == "valid")
    refit, test = matrix.where(F.col("split") == "refit"), matrix.where(F.col("split") == "test")
    weight = B.positive_weight(fit)

    def task(fam: Family, seed: int):
        def run():
            kept = [f"{journal}/{fam.label}-{seed}-{part}" if journal else None for part in ("fit", "refit")]
            again = R.Booster(refit, features, fam.preset, seed, weight, journal=kept[1])
            res = R.stop_early(R.Booster(fit, features, fam.preset, seed, weight, journal=kept[0]), valid, refit=again)
            v = R.score(res.model, valid, keep=(S.ID, S.LABEL))
            ap = scored_average_precision(v)
            rounds = B.refit_rounds(res.best, REFIT_SCALE, fam.refit_floor)
            t = R.score(again.grow_to(rounds), test)
            long = (v.drop(S.LABEL).withColumn("split", F.lit("valid"))
                    .unionByName(t.withColumn("split", F.lit("test")))
                    .withColumns({"model_family": F.lit(fam.label), "seed": F.lit(seed).cast("int")}))
            long = materialise(long)
            log.info("%s seed %d: best round %d, validation AP %s, refit rounds %d", fam.label, seed, res.best, ap,
                     rounds)
            return long, {"family": fam.label, "seed": seed, "best": res.best, "valid_ap": ap, "refit": rounds}
        return run

    tasks = [task(f, s) for s in seeds for f in families]
    results = B.run_parallel(tasks, parallelism)
    scores = results[0][0]
    for r in results[1:]:
        scores = scores.unionByName(r[0])
    return scores.select("model_family", "seed", "split", S.ID, "score"), {"models": [r[1] for r in results]}


def seed_ensemble_scores(spark: SparkSession, folder: str, seeds=SEEDS, overrides: dict | None = None) -> DataFrame:
    """Validation and test scores of both families under five seeds, as one long table."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test))
    scores, _ = seed_ensemble(m, M.LEDGER_FEATURES, seed_families(overrides), seeds)
    return scores


def _rank_blend_test(scores: DataFrame) -> DataFrame:
    as_models = scores.select(S.ID, "split", "model_family", F.col("seed").alias("model_run"), "score")
    return rank_blend(as_models.where(F.col("split") == "test")).select(S.ID, S.TARGET)


def _blend_valid_ap(scores: DataFrame, matrix: DataFrame) -> float | None:
    as_models = scores.select(S.ID, "split", "model_family", F.col("seed").alias("model_run"), "score")
    blended = rank_blend(as_models.where(F.col("split") == "valid"))
    labels = matrix.where(F.col("split") == "valid").select(S.ID, S.LABEL)
    return scored_average_precision(blended.join(labels, S.ID).withColumnRenamed(S.TARGET, "score"))


def seed_rank_recipe(spark: SparkSession, folder: str, out_path: str | None = None, seeds=SEEDS,
                     overrides: dict | None = None, journal: str | None = None) -> RecipeResult:
    """As `seed_rank_ensemble`, with the validation figures; `journal` as in `seed_ensemble`."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test))
    scores, metrics = seed_ensemble(m, M.LEDGER_FEATURES, seed_families(overrides), seeds, journal=journal)
    scores = materialise(scores)
    metrics["blend_valid_ap"] = _blend_valid_ap(scores, m)
    sub = _submit(spark, folder, _rank_blend_test(scores), out_path)
    return RecipeResult(sub, metrics)


def seed_rank_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Ten models over five seeds and two families, blended by weighted normalised test ranks."""
    return seed_rank_recipe(spark, folder).scores


def signal_recipe(spark: SparkSession, folder: str, out_path: str | None = None, seeds=SIGNAL_SEEDS,
                  overrides: dict | None = None) -> RecipeResult:
    train, test = train_test(spark, folder)
    m = _matrix(M.feature_matrix(train, test, M.SIGNAL_FEATURES, refresh=False))
    scores, metrics = seed_ensemble(m, M.SIGNAL_FEATURES, signal_families(overrides), seeds)
    scores = materialise(scores)
    metrics["blend_valid_ap"] = _blend_valid_ap(scores, m)
    sub = _submit(spark, folder, _rank_blend_test(scores), out_path)
    return RecipeResult(sub, metrics)


def binary_signal_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """27 features with drain and empty-account signals, seven seeds, two families, rank blend."""
    return signal_recipe(spark, folder).scores


# ----------------------------------------------------- two-model mean blends

def _two_model_mean(spark: SparkSession, folder: str, matrix: DataFrame, features: list[str], scale: float,
                    seed: int = 42, out_path: str | None = None, overrides: dict | None = None) -> RecipeResult:
    fit, valid = matrix.where(F.col("split") == "fit"), matrix.where(F.col("split") == "valid")
    refit, test = matrix.where(F.col("split") == "refit"), matrix.where(F.col("split") == "test")
    weight = B.positive_weight(fit)
    families = [_family("leafwise_regularised", overrides), _family("depth6", overrides)]

    def task(family: B.Preset):
        def run():
            again = R.Booster(refit, features, family, seed, weight)
            res = R.stop_early(R.Booster(fit, features, family, seed, weight), valid, refit=again)
            v = R.score(res.model, valid, keep=(S.ID, S.LABEL))
            rounds = B.refit_rounds(res.best, scale, 1)
            t = R.score(again.grow_to(rounds), test)
            return materialise(v), materialise(t), {"family": family.name, "best": res.best, "refit": rounds,
                                                     "valid_ap": scored_average_precision(v)}
        return run

    (v1, t1, m1), (v2, t2, m2) = B.run_parallel([task(f) for f in families], 2)
    vmean = v1.join(v2.withColumnRenamed("score", "s2").drop(S.LABEL), S.ID).withColumn(
        "score", (F.col("score") + F.col("s2")) / 2)
    metrics = {"models": [m1, m2], "mean_valid_ap": scored_average_precision(vmean)}
    log.info("two-model blend: %s", metrics)
    tmean = clip_scores(t1.join(t2.withColumnRenamed("score", "s2"), S.ID).select(
        S.ID, ((F.col("score") + F.col("s2")) / 2).alias(S.TARGET)))
    return RecipeResult(_submit(spark, folder, tmean, out_path), metrics)


def ledger_feature_scoring(spark: SparkSession, folder: str, overrides: dict | None = None) -> DataFrame:
    """20 ledger-aware features; mean of two boosted models refitted with scaled round counts."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test))
    return _two_model_mean(spark, folder, m, M.LEDGER_FEATURES, REFIT_SCALE, overrides=overrides).scores


def selected_feature_blend(spark: SparkSession, folder: str, overrides: dict | None = None) -> DataFrame:
    """17 selected features; equal mean of a leaf-wise and a depth-6 model refitted with their best rounds."""
    train, test = train_test(spark, folder)
    m = _matrix(M.feature_matrix(train, test, M.SELECTED_FEATURES))
    return _two_model_mean(spark, folder, m, M.SELECTED_FEATURES, 1.0, overrides=overrides).scores


def temporal_recipe(spark: SparkSession, folder: str, seed: int = 42, out_path: str | None = None,
                    overrides: dict | None = None) -> RecipeResult:
    train, test = train_test(spark, folder)
    m = _matrix(M.temporal_feature_matrix(train, test))
    fit, valid = m.where(F.col("split") == "fit"), m.where(F.col("split") == "valid")
    family = _family("leafwise_regularised", overrides)
    weight = B.positive_weight(fit)
    again = R.Booster(m.where(F.col("split") == "refit"), M.TEMPORAL_FEATURES, family, seed, weight)
    res = R.stop_early(R.Booster(fit, M.TEMPORAL_FEATURES, family, seed, weight), valid, refit=again)
    v = R.score(res.model, valid, keep=(S.ID, S.LABEL))
    model = again.grow_to(res.best)
    importances = model.split_counts()
    metrics = {"best": res.best, "valid_ap": scored_average_precision(v), "importances": importances}
    log.info("temporal recipe: best %d, validation AP %s", res.best, metrics["valid_ap"])
    imp = spark.createDataFrame([(f, float(c)) for f, c in sorted(importances.items())],
                                "feature string, importance double")
    imp.write.mode("overwrite").parquet(scratch_path(spark, "importances"))
    scored = materialise(clip_scores(R.score(model, m.where(F.col("split") == "test"), out=S.TARGET)))
    return RecipeResult(_submit(spark, folder, scored, out_path), metrics)


def temporal_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """41 features, out-of-time early stopping on periods 90-105, refit on all labelled rows."""
    return temporal_recipe(spark, folder).scores


# ------------------------------------------------------- out-of-fold recipe

OOF_ROW_FEATURES = ["period", "amount", S.OB, S.OA, S.DB, S.DA, "is_op03", "amount_log", "orig_chg", "dest_chg",
                    "orig_no_move", "dest_no_move", "weird_orig", "weird_dest", "amt_to_orig", "amt_to_dest",
                    "orig_chg_ratio", "dest_chg_ratio", "orig_bal_neg"]
OOF_ACCOUNT_FEATURES = ["origin_account_freq", "destination_account_freq", "orig_n_tx", "orig_n_dest",
                        "orig_amount_mean", "orig_amount_std", "orig_amount_max", "dest_n_tx", "dest_n_orig",
                        "dest_amount_mean", "dest_amount_std", "origin_account_te", "destination_account_te",
                        "operation_te"]
OOF_FEATURES = OOF_ROW_FEATURES + OOF_ACCOUNT_FEATURES


def oof_matrix(train: DataFrame, test: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """33 features for train rows (with fold) and test rows; encodings out of fold for train rows."""
    def rows(df):
        return L.with_features(df, L.operation_amount_features(), L.balance_change_features(),
                               L.no_move_flags_strict(), L.ledger_mismatch_flags())
    folded = stratified_folds(train, k, seed)
    tr = M.attach_account_statistics(rows(folded), train, 0.0, keys=(S.ORIGIN, S.DESTINATION)).drop(
        "origin_account_te", "destination_account_te")
    tr = E.oof_target_encode(tr, (S.ORIGIN, S.DESTINATION, S.OPERATION), "fold")
    te = M.attach_account_statistics(rows(test.withColumn(S.LABEL, F.lit(None).cast("int"))), train, 0.0)
    te = te.withColumn("fold", F.lit(-1))
    fill = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in OOF_FEATURES}
    cols = [S.ID, "fold", F.col(S.LABEL).cast("int").alias(S.LABEL)]
    return (tr.withColumn("split", F.lit("train")).withColumns(fill).select(*cols, "split", *OOF_FEATURES)
            .unionByName(te.withColumn("split", F.lit("test")).withColumns(fill).select(*cols, "split", *OOF_FEATURES)))


def cross_validate(matrix: DataFrame, k: int = 5, seed: int = 42, parallelism: int = 5,
                   overrides: dict | None = None) -> dict:
    """Per fold: fit on the other folds, stop early on the fold's AP, score it and the test rows."""
    train = matrix.where(F.col("split") == "train")
    test = matrix.where(F.col("split") == "test")
    family = _family("leafwise_fold", overrides)

    def task(fold: int):
        def run():
            inside, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
            weight = B.positive_weight(inside)
            res = R.stop_early(R.Booster(inside, OOF_FEATURES, family, seed, weight), held)
            oof = materialise(R.score(res.model, held, keep=(S.ID, "fold", S.LABEL)))
            tst = materialise(R.score(res.model, test))
            counts = res.model.split_counts()
            return oof, tst, {"fold": fold, "best": res.best, "ap": scored_average_precision(oof)}, counts
        return run

    results = B.run_parallel([task(f) for f in range(k)], parallelism)
    oof = results[0][0]
    tst = results[0][1]
    for r in results[1:]:
        oof = oof.unionByName(r[0])
        tst = tst.unionByName(r[1])
    test_mean = tst.groupBy(S.ID).agg((F.sum("score") / F.lit(float(k))).alias(S.TARGET))
    pooled = scored_average_precision(oof)
    log.info("out-of-fold AP per fold %s, pooled %s", [r[2] for r in results], pooled)
    return {"oof": oof, "test": clip_scores(test_mean), "folds": [r[2] for r in results], "pooled_ap": pooled,
            "importances": [r[3] for r in results]}


def cross_validate_booster(spark: SparkSession, folder: str, overrides: dict | None = None) -> DataFrame:
    """Out-of-fold scores of five stratified fold models for every labelled transfer."""
    train, test = train_test(spark, folder)
    cv = cross_validate(_matrix(oof_matrix(train, test)), overrides=overrides)
    return cv["oof"].select(S.ID, "fold", F.col("score").alias("oof_score"))


def booster_feature_importance(spark: SparkSession, folder: str, overrides: dict | None = None) -> DataFrame:
    """Split counts per feature in the five fold models, averaged over folds."""
    train, test = train_test(spark, folder)
    cv = cross_validate(_matrix(oof_matrix(train, test)), overrides=overrides)
    rows = []
    for f in OOF_FEATURES:
        counts = [imp[f] for imp in cv["importances"]]
        rows.append((f, float(sum(counts)) / len(counts), sum(1 for c in counts if c > 0)))
    return spark.createDataFrame(rows, "feature string, mean_importance double, n_folds_used int")


def oof_recipe(spark: SparkSession, folder: str, out_path: str | None = None,
               overrides: dict | None = None) -> RecipeResult:
    train, test = train_test(spark, folder)
    cv = cross_validate(_matrix(oof_matrix(train, test)), overrides=overrides)
    imp_rows = [(i, f, float(c)) for i, imp in enumerate(cv["importances"]) for f, c in imp.items()]
    spark.createDataFrame(imp_rows, "fold int, feature string, importance double").write.mode("overwrite").parquet(
        scratch_path(spark, "fold-importances"))
    sub = _submit(spark, folder, cv["test"], out_path)
    return RecipeResult(sub, {"folds": cv["folds"], "pooled_ap": cv["pooled_ap"]})


def oof_target_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold target encodings, five stratified fold models, test score averaged over folds."""
    return oof_recipe(spark, folder).scores


# ------------------------------------------------------------ starter recipe

STARTER_NUMERIC = ["period", "amount", S.OB, S.OA, S.DB, S.DA, "amount_log1p", "origin_balance_change",
                   "destination_balance_change", "amount_to_origin_before", "amount_to_destination_before",
                   "origin_account_freq", "destination_account_freq"]
STARTER_FEATURES = STARTER_NUMERIC + [f"operation_{l}" for l in S.OPERATION_LEVELS]


def starter_features(target: DataFrame, source: DataFrame) -> DataFrame:
    """The starter recipe's features of `target` with encodings and medians fitted on `source` only."""
    tgt = E.frequency_encode(P.starter_row_features(target), source, S.ACCOUNTS)
    src = E.frequency_encode(P.starter_row_features(source), source, S.ACCOUNTS)
    tgt = E.median_impute(tgt, src, STARTER_NUMERIC)
    return E.one_hot_encode(tgt, source, S.OPERATION, S.OPERATION_LEVELS)


def starter_recipe(spark: SparkSession, folder: str, seed: int = 42, out_path: str | None = None,
                   overrides: dict | None = None) -> RecipeResult:
    train, test = train_test(spark, folder)
    family = _family("starter", overrides)
    fit, valid = train.where(F.col(S.PERIOD) < 90), train.where(F.col(S.PERIOD) >= 90)
    vfit = materialise(starter_features(fit, fit))
    vval = starter_features(valid, fit)
    vmodel = B.fit_booster(vfit, STARTER_FEATURES, family, seed)
    valid_ap = scored_average_precision(B.score(vmodel, vval, STARTER_FEATURES, keep=(S.ID, S.LABEL)))
    full = materialise(starter_features(train, train))
    model = B.fit_booster(full, STARTER_FEATURES, family, seed)
    scored = clip_scores(B.score(model, starter_features(test, train), STARTER_FEATURES, out=S.TARGET))
    log.info("starter recipe: validation AP %s", valid_ap)
    return RecipeResult(_submit(spark, folder, scored, out_path), {"valid_ap": valid_ap})


def starter_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Minimal recipe: row features, account frequencies, median imputation, one-hot operation, boosted trees."""
    return starter_recipe(spark, folder).scores


def saved_model_scoring(spark: SparkSession, folder: str, seed: int = 42, rounds: int = B.PRESETS["starter"].max_rounds,
                        path: str | None = None) -> DataFrame:
    """The starter recipe fitted as one object, saved, loaded back and applied to the raw unlabelled transfers.

    Returns id, target (from the loaded copy) and target_before_save (from the object that was saved), which are equal.
    """
    train, test = train_test(spark, folder)
    fitted = P.fit_pipeline(train, STARTER_NUMERIC, seed, rounds)
    path = path or scratch_path(spark, "starter-model")
    fitted.save(path)
    before = P.pipeline_scores(fitted, test, "target_before_save")
    return P.pipeline_scores(P.PipelineModel.load(path), test).join(before, S.ID)


# --------------------------------------------------------------- wide recipe

def wide_recipe(spark: SparkSession, folder: str, seed: int = 42, out_path: str | None = None,
                overrides: dict | None = None) -> RecipeResult:
    train, test = train_test(spark, folder)
    wide = materialise(M.wide_feature_tables(train, test))
    stage = scratch_path(spark, "wide-stage")
    wide.write.mode("overwrite").partitionBy("split").parquet(stage)
    labelled = stratified_holdout(wide.where(F.col("split") == "train"), 0.2, seed)
    fit, hold = labelled.where(~F.col("holdout")), labelled.where(F.col("holdout"))
    family = _family("leafwise_wide", overrides)
    weight = B.positive_weight(fit)
    res = R.stop_early(R.Booster(fit, M.WIDE_FEATURES, family, seed, weight), hold)
    hold_ap = scored_average_precision(R.score(res.model, hold, keep=(S.ID, S.LABEL)))
    scored = materialise(clip_scores(R.score(res.model, wide.where(F.col("split") == "test"), out=S.TARGET)))
    log.info("wide recipe: best %d, holdout AP %s", res.best, hold_ap)
    return RecipeResult(_submit(spark, folder, scored, out_path), {"best": res.best, "holdout_ap": hold_ap,
                                                                  "stage": stage})


def wide_feature_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """75 label-free features over train and test together and one model stopped on a stratified holdout."""
    return wide_recipe(spark, folder).scores


# ------------------------------------------------------ permutation selection

def permutation_importance(model, valid: DataFrame, features: list[str], seed: int = 42) -> list[tuple[str, float]]:
    """AP drop on `valid` when one feature's values are re-paired with other rows (seeded, exact shuffle)."""
    base = scored_average_precision(B.score(model, valid, features, keep=(S.ID, S.LABEL)))
    out = []
    pos = seeded_positions(valid, [], S.ID, seed, "_to")
    pos = seeded_positions(pos, [], S.ID, seed + 1, "_from")
    pos = materialise(pos)
    for f in features:
        donor = pos.select(F.col("_from").alias("_to"), F.col(f).alias("_donor"))
        shuffled = pos.join(donor, "_to").withColumn(f, F.col("_donor")).drop("_donor")
        ap = scored_average_precision(B.score(model, shuffled, features, keep=(S.ID, S.LABEL)))
        out.append((f, (base or 0.0) - (ap or 0.0)))
    return out


def permutation_feature_selection(spark: SparkSession, folder: str, seed: int = 42, rounds: int = 100,
                                  overrides: dict | None = None) -> DataFrame:
    """Permutation importance of the 20 ledger features on periods 90-105; kept when positive."""
    train, test = train_test(spark, folder)
    m = _matrix(M.ledger_feature_matrix(train, test))
    fit, valid = m.where(F.col("split") == "fit"), m.where(F.col("split") == "valid")
    model = B.fit_booster(fit, M.LEDGER_FEATURES, _family("leafwise_seeded", overrides), seed, rounds,
                          B.positive_weight(fit))
    imp = permutation_importance(model, valid, M.LEDGER_FEATURES, seed)
    return spark.createDataFrame([(f, v, v > 0) for f, v in imp], "feature string, importance double, kept boolean")
