from forumlake import session


def test_checkpoint_folder_comes_from_the_session(spark):
    root = session.checkpoint_root(spark)
    assert root.rstrip("/").endswith("checkpoints")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_output_root_prefers_its_own_setting(spark, scratch_dir):
    default = session.output_root(spark)
    assert default.startswith(session.checkpoint_root(spark))
    spark.conf.set(session.OUTPUT_KEY, scratch_dir)
    try:
        assert session.output_root(spark) == scratch_dir.rstrip("/")
    finally:
        spark.conf.unset(session.OUTPUT_KEY)


def test_fresh_folders_differ(spark):
    a = session.fresh_folder("/shared/x", "run")
    b = session.fresh_folder("/shared/x", "run")
    assert a != b and a.startswith("/shared/x/run-")


def test_jobs_pin_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        session.use_utc(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
