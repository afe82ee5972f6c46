"""Jobs and reports over the input tables of one folder.

Every public function here takes ``(spark, folder, ...)``, reads the tables it needs
with declared schemas and returns a lazy DataFrame (jobs that must write, such as
imports and erases, write to new locations under the session's checkpoint folder and
return the DataFrame read back from what they wrote).
"""
