-- Bronze rows stamped strictly after the second smallest distinct stamp.
SELECT * FROM bronze_trips
WHERE _timestamp > (SELECT min(_timestamp) FROM bronze_trips
                    WHERE _timestamp > (SELECT min(_timestamp) FROM bronze_trips))
