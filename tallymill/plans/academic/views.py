"""Views of the academic tables with columns renamed to avoid ambiguity in joins."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.constraints import TableRules
from tallymill.operators.joins import join_to_parent
from tallymill.plans.academic import schema


class AcademicTables:
    """Reader for a directory's tables that prefixes ``id`` and ``name`` with the entity name."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._data_dir = data_dir

    def departments(self) -> DataFrame:
        """Return departments, keyed by ``department_id``."""
        return self._prefixed(schema.DEPARTMENTS, "department", "code", "name")

    def students(self, *columns: str) -> DataFrame:
        """Return ``student_id`` and the given student columns."""
        return self._prefixed(schema.STUDENTS, "student", "name").select(
            "student_id", *columns
        )

    def professors(self, *columns: str) -> DataFrame:
        """Return ``professor_id`` and the given professor columns."""
        professors = self._prefixed(schema.PROFESSORS, "professor", "name")
        return professors.select("professor_id", *columns)

    def courses(self) -> DataFrame:
        """Return courses, keyed by ``course_id``."""
        return self._prefixed(schema.COURSES, "course", "name")

    def classrooms(self) -> DataFrame:
        """Return ``classroom_id``, ``building`` and ``room_no`` for each classroom."""
        return self._prefixed(schema.CLASSROOMS, "classroom").drop("capacity")

    def offerings(self) -> DataFrame:
        """Return course offerings, keyed by ``offering_id``."""
        return self._prefixed(schema.COURSE_OFFERINGS, "offering")

    def offerings_with_course(self, *columns: str) -> DataFrame:
        """Inner join offerings to courses, adding the given course columns."""
        courses = self.courses().select("course_id", *columns)
        return join_to_parent(self.offerings(), courses, ["course_id"])

    def advisors(self) -> DataFrame:
        """Return all advisor assignments, including duplicates."""
        return schema.read(self._spark, self._data_dir, schema.ADVISORS)

    def enrollments(self) -> DataFrame:
        """Return all enrollments, including duplicates."""
        return schema.read(self._spark, self._data_dir, schema.ENROLLMENTS)

    def _prefixed(self, table: TableRules, prefix: str, *columns: str) -> DataFrame:
        renames = {name: f"{prefix}_{name}" for name in ("id", *columns)}
        return schema.read(self._spark, self._data_dir, table).withColumnsRenamed(
            renames
        )
