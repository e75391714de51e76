-- Every enrollment with its letter grade.
SELECT *,
       CASE WHEN score > 100 THEN NULL
            WHEN score >= 95 THEN 'A+' WHEN score >= 90 THEN 'A0'
            WHEN score >= 85 THEN 'B+' WHEN score >= 80 THEN 'B0'
            WHEN score >= 75 THEN 'C+' WHEN score >= 70 THEN 'C0'
            WHEN score >= 65 THEN 'D+' WHEN score >= 60 THEN 'D0'
            WHEN score >= 0 THEN 'F' END AS grade
FROM enrollments
