"""Ensemble jobs without a SQL statement, against the rules restated in plain Python."""

import os
import re
from collections import defaultdict

import pytest

from nunatak.plans import ensembles
from nunatak.plans.presets import DEFAULT_CHOICES, preset_rows
from nunatak.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def run_id_text(raw: str) -> str:
    s = raw.strip()
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", s)
    return str(int(m.group(1))) if m else s


@pytest.mark.parametrize("folder", FOLDERS)
def test_columns_to_options_maps_every_parameter_and_reads_back(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    clean = {r.run_id: r for r in ensembles.ensemble_table_clean(spark, root).collect()}
    got = defaultdict(dict)
    for r in ensembles.columns_to_options(spark, root).collect():
        got[r.run_id][r.opt_key] = (r.value, r.opt_value)
    assert set(got) == set(clean)
    for run, row in clean.items():
        want = {key: getattr(row, col) for col, key in ensembles.PARAM_OPTIONS}
        assert set(got[run]) == set(want) and len(want) == 10
        for key, v in want.items():
            value, text = got[run][key]
            assert value == v
            assert (text is None and v is None) or float(text) == v


@pytest.mark.parametrize("folder", FOLDERS)
def test_run_scripts_merge_layers_and_parameters(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    clean_runs = {r.run_id for r in ensembles.ensemble_table_clean(spark, root).collect()}
    param_text = defaultdict(list)
    for r in ensembles.parameter_options(ensembles.ensemble_table_clean(spark, root)).collect():
        param_text[r.run_id].append((r.map_pos, r.opt_key, r.opt_value))
    layers = defaultdict(list)
    for r in read_table(spark, root, "option_layers").collect():
        run = run_id_text(r.run_id)
        if run in clean_runs:
            layers[run].append((float(r.layer), r.pos, r.opt_key.strip(), r.opt_value))
    known = {r.opt_key.strip() for r in read_table(spark, root, "option_keys").collect()}
    want = {}
    for run in clean_runs:
        rows = list(dict.fromkeys(layers[run]))  # exact repeats count once
        top = max([p for _, p, _, _ in rows], default=-1)
        rows += [(2.5, top + 1 + m, k, v) for m, k, v in param_text[run]]
        best, first = {}, {}
        for layer, pos, key, value in rows:
            if key not in best or (layer, pos) > best[key][0]:
                best[key] = ((layer, pos), value)
            first[key] = min(first.get(key, pos), pos)
        keys = sorted(best, key=lambda k: (first[k], k))
        out_file = f"icecap_g1000m_id_{run}_1980_2016.nc"
        args = " ".join(["-o", out_file, *[f"-{k} {best[k][1]}" for k in keys]])
        want[run] = (out_file, args, len(keys), sorted(k for k in keys if k not in known))
    got = {r.run_id: (r.out_file, r.args, r.n_options, list(r.unknown)) for r in ensembles.ensemble_run_scripts(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_preset_lookup_and_unknown_choices(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    presets = defaultdict(list)
    for kind, choice, layer, pos, key, value in preset_rows():
        presets[(kind, choice)].append((layer, pos, key, value))
    runs = {(run_id_text(r.id), r.climate.strip().lower()) for r in read_table(spark, root, "ensemble_runs").collect()}
    want, unknown = set(), set()
    for run, climate in runs:
        choices = [*DEFAULT_CHOICES.items(), ("climate", climate)]
        for kind, choice in choices:
            for layer, pos, key, value in presets.get((kind, choice), []):
                want.add((run, kind, choice, layer, pos, key, value))
        if ("climate", climate) not in presets:
            unknown.add((run, "climate", climate))
    got = ensembles.preset_option_lookup(spark, root).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == want
    unknown_got = [tuple(r) for r in ensembles.unknown_preset_choices(spark, root).collect()]
    assert len(unknown_got) == len(set(unknown_got)) and set(unknown_got) == unknown
