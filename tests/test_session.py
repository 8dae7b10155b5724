"""The shared work folder in a session that sets no spark.checkpoint.dir."""

import subprocess
import sys
import textwrap


def test_local_session_without_checkpoint_setting_gets_a_folder():
    code = textwrap.dedent("""
        from premia.session import local_session, new_work_dir
        spark = local_session(cores=1)
        path = new_work_dir(spark, "trial")
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
        assert new_work_dir(spark, "trial") != path
        print("written")
    """)
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert "written" in done.stdout, done.stderr[-2000:]
