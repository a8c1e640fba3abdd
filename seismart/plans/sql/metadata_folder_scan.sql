-- uses: landing_cells
SELECT file_path, cells['filename'] AS filename, cells['network'] AS network, cells['station'] AS station,
    cells['channel'] AS channel, cells['starttime'] AS starttime, cells['endtime'] AS endtime,
    $number(cells['sampling_rate']) AS sampling_rate, $number(cells['delta']) AS delta, $integer(cells['npts']) AS npts,
    $number(cells['calib']) AS calib, cells['title'] AS title
FROM (SELECT file_path, map_from_entries(list((column_name, cell))) AS cells FROM landing_cells WHERE record > 0
    GROUP BY file_path, record)
