"""Jobs over a folder of back-office tables.

Every public function here takes ``(spark, base_dir)`` plus keyword options and
returns a lazy DataFrame; nothing is collected to the driver.  ``now`` and
``user`` are explicit arguments in place of an ambient clock and login; their
defaults are the clock of the current data cut and the service accounts that
run each job.
"""
