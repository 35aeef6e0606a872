"""Task functions can be unpickled on executors that do not have the library installed."""

import subprocess
import sys

from pyspark import cloudpickle

from salesweave.llm import (
    decontamination,
    difference_cover,
    embedding_dedup,
    jaccard_join,
    language_id,
    substring_dedup,
    suffix_dedup,
    token_store,
)


def test_task_functions_unpickle_without_library_installed(tmp_path):
    tasks = [
        decontamination._search,
        difference_cover._flag_first_occurrences,
        embedding_dedup._search_area,
        embedding_dedup._compare_tile_members,
        embedding_dedup._brute_force_link_counts,
        jaccard_join._prune_pairs,
        jaccard_join._verify_pairs,
        language_id._predict_languages,
        substring_dedup._remove_marked_words,
        suffix_dedup._remove_marked_bytes,
        token_store._compress,
    ]
    script = "import pickle, sys; sys.modules['salesweave'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
